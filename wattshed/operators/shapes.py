"""Polygon layer operations: areas, centroids, bounding box filters and grid cell intersection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from wattshed.functions.geometry import (
    BoundingBox,
    UtmZone,
    area_and_centroid,
    edges,
    intersects_box,
    to_utm,
)

# Width of a weather cell in degrees. Cell centres lie on multiples of this value.
CELL_DEGREES = 0.1

# Columns holding a cell's integer position on that lattice.
LATTICE = ("cell_row", "cell_column")

# Half a cell plus an epsilon, so that a shape ending exactly on a border intersects the cells on both sides.
_CELL_HALF_WIDTH = "0.5000000001D"


def with_shape_metrics(layer_df: DataFrame, utm_zone: UtmZone = UtmZone()) -> DataFrame:
    """Replace `geometry` with its polygon and hole counts, UTM area and centroid, and centroid in degrees."""
    metrics_df = layer_df.withColumn(
        "projected", to_utm("geometry", utm_zone)
    ).withColumns(
        {
            "in_metres": area_and_centroid("projected", "x", "y"),
            "in_degrees": area_and_centroid("geometry"),
        }
    )
    return metrics_df.selectExpr(
        *(column for column in layer_df.columns if column != "geometry"),
        "size(geometry) AS polygons",
        "size(flatten(geometry)) - size(geometry) AS holes",
        "in_metres.area / 1e6 AS area_km2",
        "in_metres.x AS x_m",
        "in_metres.y AS y_m",
        "in_degrees.x AS lon",
        "in_degrees.y AS lat",
    )


def filter_by_bbox(layer_df: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return the rows whose `geometry` intersects `bbox`."""
    return (
        layer_df.withColumn("edges", edges("geometry"))
        .filter(intersects_box("edges", bbox))
        .drop("edges")
    )


def with_lattice_position(
    cells_df: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Add `cell_row` and `cell_column` from the `latitude` and `longitude` of cell centres."""
    axes = zip(LATTICE, ("latitude", "longitude"))
    return cells_df.withColumns(
        {
            name: expr(f"CAST(rint({axis} / {cell_degrees}D) AS bigint)")
            for name, axis in axes
        }
    )


def intersecting_cells(
    shapes_df: DataFrame, keys: Sequence[str], cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Return the lattice cells that intersect each shape; `keys` identify a shape.

    Uses scanline rasterisation. Within a lattice row, every edge marks the cells it passes through,
    and the interior is filled by the even-odd rule along the row's centre line. Cost scales with the
    edges and covered cells, not the bounding box, and a large shape is parallelised across its rows.
    """
    scaled_coords = [
        f"{coord} / {cell_degrees}D AS {coord}" for coord in ("x0", "y0", "x1", "y1")
    ]
    row_range = f"sequence(ceil(least(y0, y1) - {_CELL_HALF_WIDTH}), floor(greatest(y0, y1) + {_CELL_HALF_WIDTH}))"
    edge_rows_df = (
        shapes_df.select(*keys, inline(edges("geometry")))
        .selectExpr(*keys, *scaled_coords)
        .selectExpr("*", f"explode({row_range}) AS cell_row")
    )

    def interpolate_x(y: str, if_horizontal: str) -> str:
        return f"IF(y0 = y1, {if_horizontal}, x0 + (x1 - x0) * least(1D, greatest(0D, ({y} - y0) / (y1 - y0))))"

    def build_span(west: str, east: str) -> str:
        return f"struct(ceil({west} - {_CELL_HALF_WIDTH}) AS first, floor({east} + {_CELL_HALF_WIDTH}) AS last)"

    x_bounds = f"{interpolate_x(f'cell_row - {_CELL_HALF_WIDTH}', 'x0')}, {interpolate_x(f'cell_row + {_CELL_HALF_WIDTH}', 'x1')}"
    crossing = f"IF((y0 <= cell_row) != (y1 <= cell_row), {interpolate_x('cell_row', 'NULL')}, NULL)"
    scanlines_df = edge_rows_df.groupBy(*keys, "cell_row").agg(
        expr(
            f"collect_set({build_span(f'least({x_bounds})', f'greatest({x_bounds})')}) AS outline"
        ),
        expr(f"sort_array(collect_list({crossing})) AS crossings"),
    )
    span_starts = "filter(crossings, (x, i) -> i % 2 = 0)"
    interior_spans = (
        f"transform({span_starts}, (x, i) -> {build_span('x', 'crossings[2 * i + 1]')})"
    )
    cell_columns = f"array_distinct(flatten(transform(concat(outline, {interior_spans}), s -> sequence(s.first, s.last))))"
    return scanlines_df.selectExpr(
        *keys, "cell_row", f"explode({cell_columns}) AS cell_column"
    )
