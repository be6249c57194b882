"""Splits all-pairs comparisons within groups into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from wattshed.llm.skew import is_hot_key, look_up


def assign_tiles(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    capacity: int,
    load: str = "1",
) -> DataFrame:
    """Assign each group's members to tiles so that every (query, target) pair shares exactly one tile.

    `members` flags queries with `seeks` and targets with `hosts`, and is read twice. Each side of a group is
    hash-partitioned on the `member` column into partitions with a total `load` of about `capacity`. A tile pairs
    one partition from each side, so a group within capacity is a single tile. The result has one row per member
    and tile, with `tile`, `seeks_here` and `hosts_here`. Pairs are never materialized as rows, and no task holds
    an entire large group.
    """
    partition_counts = members.groupBy(*group).agg(
        expr(
            f"greatest(1, ceil(sum({load}) FILTER (WHERE seeks) / {capacity})) AS seeker_parts"
        ),
        expr(
            f"greatest(1, ceil(sum({load}) FILTER (WHERE hosts) / {capacity})) AS host_parts"
        ),
        expr("count(*) AS load"),
    )
    large_groups = partition_counts.filter(
        expr("seeker_parts > 1 OR host_parts > 1") | is_hot_key()
    )
    partitioned = (
        look_up(members, large_groups, group, xxhash64(member))
        .fillna(1, ["seeker_parts", "host_parts"])
        .selectExpr(
            "*",
            f"pmod(xxhash64({member}), seeker_parts) * host_parts AS row_start",
            f"pmod(xxhash64({member}), host_parts) AS host_part",
        )
    )
    query_tiles = "if(seeks, sequence(row_start, row_start + host_parts - 1), array())"
    target_tiles = "if(hosts, sequence(host_part, seeker_parts * host_parts - 1, host_parts), array())"
    return partitioned.selectExpr(
        "*", f"explode(array_union({query_tiles}, {target_tiles})) AS tile"
    ).selectExpr(
        *members.columns,
        "tile",
        "seeks AND tile - tile % host_parts = row_start AS seeks_here",
        "hosts AND tile % host_parts = host_part AS hosts_here",
    )


def tile_bucket_key(group: str, n_buckets: int) -> Column:
    """Return a grouping key that batches small tiles together to amortize the fixed cost of each Python UDF call.

    `group` must name a hash column. The first tile of each group goes to one of `n_buckets` shared buckets, and
    every additional tile gets its own bucket.
    """
    return expr(
        f"if(tile = 0, pmod({group}, {max(n_buckets, 1)}), xxhash64({group}, tile))"
    )
