"""Estimate the embedding dimension of temperature series with the false-nearest-neighbour test.

Kennel, Brown and Abarbanel, "Determining embedding dimension for phase-space reconstruction using a
geometrical construction", 1992. Two nearby delay vectors of `dimension` values are false
neighbours if their next values differ by far more than the distance between the vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from wattshed.domain import sql_list
from wattshed.operators.joins import broadcast_if_small, union_by_name
from wattshed.session import checkpoint, get_task_count

MAX_DIMENSION = 15
ACCEPTED_FRACTION = 0.01

# Number of points per block in the nearest-neighbour search.
BLOCK_POINTS = 512

# Projections of a vector onto the first four Walsh functions, computed from its prefix `sums`. The axes are
# orthogonal, so the distance between two projected points is a lower bound on their true distance.
_PROJECTIONS = {
    "warmth": "sums[dimension] / sqrt(dimension)",
    "slope": "(sums[half] + sums[dimension - half] - sums[dimension]) / sqrt(greatest(2 * half, 1))",
    "bend": "(opening + closing) / sqrt(greatest(4 * quarter, 1))",
    "twist": "(opening - closing) / sqrt(greatest(4 * quarter, 1))",
}

# Squared distances within this tolerance differ only by floating-point noise and are treated as ties.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FalseNeighbourCriteria:
    """Thresholds for the false-nearest-neighbour test.

    A neighbour is false if the difference in next values exceeds `ratio` times the distance. Pairs within
    `time_window` positions or `min_distance` of each other are excluded.
    """

    ratio: float = 10.0
    time_window: int = 10
    min_distance: float = 1e-6


def delay_vectors(series: DataFrame, key: str, max_dimension: int) -> DataFrame:
    """Build the delay `vector` of non-null values and its `following` value for each `dimension` and `position`.

    Series with fewer than `max_dimension` values are dropped. `following` is null near the end of a series. Each row
    also has the series `length` and the vector's projections.
    """
    time_ordered_window = f"OVER (PARTITION BY {key} ORDER BY ts)"
    lead_exprs = sql_list(
        f"lead(temp_c, {offset}) {time_ordered_window}"
        for offset in range(max_dimension + 1)
    )
    indexed = series.filter("temp_c IS NOT NULL").selectExpr(
        key,
        f"row_number() {time_ordered_window} AS position",
        f"array({lead_exprs}) AS ahead",
        f"count(*) OVER (PARTITION BY {key}) AS length",
    )
    prefix_sums_expr = "aggregate(ahead, array(0D), (sums, x) -> array_append(sums, element_at(sums, -1) + x)) AS sums"
    head_diff_expr = "2 * sums[quarter] - sums[2 * quarter] AS opening"
    tail_diff_expr = "sums[dimension] - 2 * sums[dimension - quarter] + sums[dimension - 2 * quarter] AS closing"
    return (
        indexed.filter(f"length >= {max_dimension}")
        .selectExpr("*", prefix_sums_expr)
        .selectExpr("*", f"explode(sequence(1, {max_dimension})) AS dimension")
        .selectExpr("*", "dimension div 2 AS half", "dimension div 4 AS quarter")
        .selectExpr("*", head_diff_expr, tail_diff_expr)
        .selectExpr(
            *(key, "position", "length", "dimension"),
            *("slice(ahead, 1, dimension) AS vector", "ahead[dimension] AS following"),
            *(f"{projection} AS {axis}" for axis, projection in _PROJECTIONS.items()),
        )
    )


def _assign_blocks(
    points: DataFrame, group_cols: Sequence[str], axes: Sequence[str], block_points: int
) -> DataFrame:
    """Add a `block` ID by partitioning points into slabs along the first axis, each slab along the next, and so on.

    This is sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997). The number of splits on an axis is
    proportional to the standard deviation along it, so that blocks have roughly equal side lengths.
    """
    first_axis, *inner_axes = axes[:3]
    spread_cols = [f"spread_{axis}" for axis in axes[:3]]
    spread_exprs = (
        f"stddev_pop({axis}) OVER (PARTITION BY {sql_list(group_cols)}) AS spread_{axis}"
        for axis in axes[:3]
    )
    side_candidates = (
        f"pow({' * '.join(spread_cols[:n])} * {block_points} / length, 1 / {n})"
        for n in range(1, len(spread_cols) + 1)
    )
    side_length = f"greatest({sql_list(side_candidates)}, 1e-9D)"
    fanout_exprs = (
        f"bigint(greatest(1, least(rint(spread_{axis} / {side_length}), length))) AS fan_{axis}"
        for axis in inner_axes
    )
    tiled = points.selectExpr("*", *spread_exprs).selectExpr(
        *points.columns, *fanout_exprs
    )
    for depth, axis in enumerate(axes[:3]):
        partition_cols, block_offset = (
            (group_cols, "0")
            if axis == first_axis
            else ([*group_cols, "block"], f"block * fan_{axis}")
        )
        rank = f"(row_number() OVER (PARTITION BY {sql_list(partition_cols)} ORDER BY {axis}, position) - 1)"
        slab_size = " * ".join(
            [
                str(block_points),
                *(f"fan_{inner_axis}" for inner_axis in inner_axes[depth:]),
            ]
        )
        tiled = tiled.withColumn(
            "block", expr(f"{block_offset} + {rank} div ({slab_size})")
        )
    return tiled.select(*points.columns, "block")


def _nearest_in_block(
    queries: pa.Table, candidates: pa.Table, criteria: FalseNeighbourCriteria
) -> pa.Table:
    """Add each query's nearest eligible candidate as `neighbour`, with `distance` and `is_false`.

    Ties are broken by earliest position.
    """
    candidates, dimension = (
        candidates.sort_by("position"),
        candidates["dimension"][0].as_py(),
    )
    query_vectors, candidate_vectors = (
        pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dimension)
        for table in (queries, candidates)
    )
    query_positions, candidate_positions = (
        table["position"].to_numpy() for table in (queries, candidates)
    )
    nearest_idx = np.zeros(len(query_vectors), int)
    found = np.zeros(len(query_vectors), bool)
    centroid = candidate_vectors.mean(axis=0)
    for start in range(0, len(query_vectors), 128):
        batch = slice(start, start + 128)
        a = query_vectors[batch] - centroid
        b = candidate_vectors - centroid
        sq_dist = (
            np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T
        )
        # The matrix product is too imprecise to tell duplicates from near-duplicates, so recheck those pairs directly.
        i, j = np.nonzero(sq_dist <= criteria.min_distance**2 + _NOISE_TOLERANCE)
        is_duplicate = (
            np.linalg.norm(query_vectors[batch][i] - candidate_vectors[j], axis=1)
            <= criteria.min_distance
        )
        sq_dist[i[is_duplicate], j[is_duplicate]] = np.inf
        sq_dist[
            np.abs(query_positions[batch, None] - candidate_positions)
            <= criteria.time_window
        ] = np.inf
        min_sq_dist = sq_dist.min(axis=1)
        nearest_idx[batch], found[batch] = (
            sq_dist <= min_sq_dist[:, None] + _NOISE_TOLERANCE
        ).argmax(axis=1), np.isfinite(min_sq_dist)
    distance = np.where(
        found,
        np.linalg.norm(query_vectors - candidate_vectors[nearest_idx], axis=1),
        np.inf,
    )
    next_value_diff = np.abs(
        queries["following"].to_numpy()
        - candidates["following"].to_numpy()[nearest_idx]
    )
    result_cols = {
        "neighbour": candidate_positions[nearest_idx],
        "distance": distance,
        "is_false": next_value_diff > criteria.ratio * distance,
    }
    return pa.table(dict(zip(queries.column_names, queries.columns)) | result_cols)


def false_neighbour_shares(
    series: DataFrame,
    key: str,
    max_dimension: int = MAX_DIMENSION,
    criteria: FalseNeighbourCriteria = FalseNeighbourCriteria(),
    block_points: int = BLOCK_POINTS,
    axes: Sequence[str] = tuple(_PROJECTIONS),
    effort: Observation | None = None,
) -> DataFrame:
    """Compute the false-neighbour fraction over all points of each series with enough non-null `temp_c` values.

    Returns `key, dimension, points, fraction`. The search is an exact blocked join. Points are partitioned into blocks
    that are compact along the projections in `axes`. Each point searches its own block first, then only the blocks
    whose bounding box over all axes lies within the distance found there. `effort` records the number of these
    cross-block lookups as `visits`.
    """

    def get_result_schema(df: DataFrame) -> StructType:
        return df.selectExpr(
            "*", "0 AS neighbour", "0D AS distance", "false AS is_false"
        ).schema

    group_cols = [key, "dimension"]
    num_partitions = get_task_count(series.sparkSession, per_core=2)
    vectors = checkpoint(
        delay_vectors(series, key, max_dimension).repartition(
            num_partitions, *group_cols
        )
    )
    points = _assign_blocks(
        vectors.filter("following IS NOT NULL"), group_cols, axes, block_points
    ).drop("length")
    blocks = points.groupBy(*group_cols, "block")
    in_block_matches = checkpoint(
        blocks.applyInArrow(
            lambda block: _nearest_in_block(block, block, criteria),
            get_result_schema(points),
        )
    )

    bound_aggs = (
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in axes
        for bound in ("min", "max")
    )
    bounding_boxes = in_block_matches.groupBy(
        *group_cols, col("block").alias("other")
    ).agg(*bound_aggs)
    axis_gaps = [
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in axes
    ]
    cross_block_queries = (
        in_block_matches.join(broadcast_if_small(bounding_boxes), group_cols)
        .filter(
            f"other != block AND sqrt({' + '.join(f'{gap} * {gap}' for gap in axis_gaps)}) <= distance + 1e-9"
        )
        .withColumn("block", col("other"))
    )
    if effort is not None:
        max_dimension_visits = expr(
            f"count_if(dimension = {max_dimension}) AS longest_vector_visits"
        )
        cross_block_queries = cross_block_queries.observe(
            effort, expr("count(*) AS visits"), max_dimension_visits
        )
    select_exprs = [
        f"{column} AS {column}"
        for column in (*group_cols, "block", "position", "vector", "following")
    ]
    queries, candidates = (
        df.selectExpr(*select_exprs) for df in (cross_block_queries, in_block_matches)
    )
    cogrouped = queries.groupBy(*group_cols, "block").cogroup(
        candidates.groupBy(*group_cols, "block")
    )
    cross_block_matches = cogrouped.applyInArrow(
        lambda left, right: _nearest_in_block(left, right, criteria),
        get_result_schema(queries),
    )

    is_false_expr = "min_by(is_false, struct(rint(distance * 1e9), neighbour)) FILTER (WHERE distance < double('inf'))"
    point_flags = (
        union_by_name([in_block_matches, cross_block_matches])
        .groupBy(*group_cols, "position")
        .agg(expr(f"{is_false_expr} AS is_false"))
    )
    fractions = point_flags.groupBy(*group_cols).agg(
        expr("count(*) AS points"), expr("avg(double(is_false)) AS fraction")
    )
    return (
        vectors.filter("position = 1")
        .select(*group_cols)
        .join(fractions, group_cols, "left")
        .fillna({"points": 0})
    )


def choose_dimension(
    fractions: DataFrame, threshold: float = ACCEPTED_FRACTION
) -> DataFrame:
    """Summarise the fractions per dimension; `chosen` flags the smallest dimension with a mean at most `threshold`."""
    summary = fractions.filter("fraction IS NOT NULL").groupBy("dimension")
    summary = summary.agg(
        expr("count(*) AS series"),
        expr("min(fraction) AS min_fraction"),
        expr("avg(fraction) AS mean_fraction"),
        expr("max(fraction) AS max_fraction"),
    )
    is_accepted = f"mean_fraction <= {threshold}"
    return summary.withColumn(
        "chosen",
        expr(
            f"{is_accepted} AND dimension = min(dimension) OVER (PARTITION BY {is_accepted})"
        ),
    )
