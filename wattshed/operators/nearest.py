"""Exact 2D k-nearest-neighbour join with no distance limit and no full cross join.

Sites are indexed in a pyramid of square tiles, each split into 8 by 8 child tiles. Every point
starts at the few top-level tiles and descends through equi-joins on the tile key. At each level, the
bounding box of each tile's sites is used to prune tiles that cannot hold one of the k nearest sites.
This bounds the number of tiles a point visits per level, regardless of cluster density or distance.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wattshed.operators.joins import top_n_per_key
from wattshed.session import checkpoint, checkpoint_with_count, get_task_count

# Maximum number of sites, or top-level tiles, compared with every point. They are counted before being broadcast.
TOP_SIZE = 256
# Maximum sites per leaf tile. Descent stops at the level where no tile exceeds this.
LEAF_SIZE = 64

# Tiles are 2^-20 units wide at level 0. The single root tile extends 2^27 units from the origin in each direction,
# which suits both degrees and metres.
_FINEST_TILES_PER_UNIT = 2**20
_ROOT_LEVEL = 16
_ROOT_EXTENT = 2**27

# Distances equal to this many decimal places are ties, broken by site order.
_TIE_DECIMALS = 9


def _grid_cell_sql(level: int | str, x: str = "site_x", y: str = "site_y") -> str:
    column, row = (
        f"shiftright(floor(({coord} + {_ROOT_EXTENT}) * {_FINEST_TILES_PER_UNIT}), 3 * {level})"
        for coord in (x, y)
    )
    return f"array({column}, {row})"


def _tile_key_sql(level: int | str) -> str:
    """Return SQL for the tile key at `level`. Below the root, the key includes the size class."""
    return (
        _grid_cell_sql(level)
        if level == _ROOT_LEVEL
        else f"array_append({_grid_cell_sql(level)}, size_class)"
    )


def _descent_levels(sites: DataFrame, top_size: int, leaf_size: int) -> list[int]:
    """Select the levels below the root to traverse, coarsest first."""
    level_stats = (
        sites.selectExpr("*", f"explode(sequence(0, {_ROOT_LEVEL - 1})) AS level")
        .groupBy("level", expr(_tile_key_sql("level")))
        .count()
        .groupBy("level")
        .agg(expr("count(*) AS tiles"), expr("max(count) AS fullest"))
    )
    selected = []
    for stats in sorted(level_stats.collect(), reverse=True):
        if not selected or stats.tiles <= top_size:
            selected = [stats]
        elif selected[-1].fullest > leaf_size and stats.tiles > selected[-1].tiles:
            selected.append(stats)
    return [stats.level for stats in selected]


def _build_tiles(sites: DataFrame, level: int) -> DataFrame:
    """Aggregate sites into tiles at `level`, with their bounding box and size range. Requires a `parent` column."""
    bounds = [
        expr(f"{agg_func}(site_{dimension}) AS {agg_func}_{dimension}")
        for dimension in ("x", "y", "size")
        for agg_func in ("min", "max")
    ]
    return sites.groupBy("parent", expr(f"{_tile_key_sql(level)} AS tile")).agg(*bounds)


def _open(frontier: DataFrame, children: DataFrame, level: int) -> DataFrame:
    """Join each point to the children of its tiles at `level`. Only the root's children are safe to broadcast."""
    return frontier.join(
        broadcast(children) if level == _ROOT_LEVEL else children, "parent"
    )


def _prune_tiles(pairs: DataFrame, point_columns: list[str], k: int) -> DataFrame:
    """Drop tiles that lie entirely farther away than k other tiles, each guaranteed to hold an eligible site."""
    min_distance = (
        "hypot(greatest(min_x - x, x - max_x, 0D), greatest(min_y - y, y - max_y, 0D))"
    )
    max_distance = (
        "hypot(greatest(x - min_x, max_x - x), greatest(y - min_y, max_y - y))"
    )
    radius = f"""nth_value({max_distance}, {k}) OVER (
        PARTITION BY point ORDER BY {max_distance} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    return (
        pairs.filter(
            "min_size BETWEEN smallest AND largest OR max_size BETWEEN smallest AND largest"
        )
        .withColumn("radius", expr(radius))
        .filter(f"radius IS NULL OR {min_distance} <= radius + 2e-{_TIE_DECIMALS}")
        .selectExpr(*point_columns, "tile AS parent")
    )


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    k: int = 1,
    size_band: tuple[float, float] | None = None,
    top_size: int = TOP_SIZE,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return `point, site, distance, rank` for the `k` sites nearest to each point.

    `points` has the columns `point, x, y` and `sites` has `site, x, y`. Both identifiers must be unique and
    may be structs with extra fields; ties go to the smallest `site`. Rows with null coordinates
    are ignored. With a `size_band` such as `(0.7, 1.3)`, both inputs also need a `size` column, and a point
    only matches sites whose size lies within those multiples of its own.
    """
    size, (low, high) = ("size", size_band) if size_band else ("1D", (0.5, 2.0))
    if not 0 < low < high:
        raise ValueError("a size band needs a positive lower limit below its upper one")
    # A size class is narrower than the band, so a single-class tile holds an eligible site
    # if and only if its smallest or largest site is eligible.
    size_class = (
        f"coalesce(floor(ln({size}) / {0.99 * math.log(high / low)}D), {-(2**62)})"
    )

    points = points.dropna(subset=["x", "y"]).selectExpr(
        "point",
        "x",
        "y",
        f"{size} * {low}D AS smallest",
        f"{size} * {high}D AS largest",
    )
    sites = sites.dropna(subset=["x", "y"]).selectExpr(
        "site",
        "x AS site_x",
        "y AS site_y",
        f"{size} AS site_size",
        f"{size_class} AS size_class",
    )
    sites, site_count = checkpoint_with_count(sites)
    levels = [_ROOT_LEVEL]
    if site_count > top_size:
        # Tiling cannot separate sites with the same location and size, and only the first k can ever be selected.
        sites = checkpoint(
            top_n_per_key(sites, ["site_x", "site_y", "site_size"], ["site"], keep=k)
        )
        levels += _descent_levels(sites, top_size, leaf_size)
        points = points.repartition(get_task_count(points.sparkSession), "point")

    frontier = points.withColumn("parent", expr(_grid_cell_sql(_ROOT_LEVEL, "x", "y")))
    for parent_level, child_level in pairwise(levels):
        tiles = _build_tiles(
            sites.withColumn("parent", expr(_tile_key_sql(parent_level))), child_level
        )
        frontier = _prune_tiles(_open(frontier, tiles, parent_level), points.columns, k)
    pairs = _open(
        frontier,
        sites.withColumn("parent", expr(_tile_key_sql(levels[-1]))),
        levels[-1],
    )

    distance = "hypot(site_x - x, site_y - y)"
    rank = f"row_number() OVER (PARTITION BY point ORDER BY rint({distance} * 1e{_TIE_DECIMALS}), site)"
    return (
        pairs.filter("site_size BETWEEN smallest AND largest")
        .selectExpr("point", "site", f"{distance} AS distance", f"{rank} AS rank")
        .filter(f"rank <= {k}")
    )
