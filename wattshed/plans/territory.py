"""Load regions, communes and urban areas, with their hierarchy, areas and centroids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattshed.domain import COMMUNE, REGION
from wattshed.operators.joins import map_codes, union_by_name, with_commune_key
from wattshed.operators.shapes import (
    LATTICE,
    with_shape_metrics,
    intersecting_cells,
    with_lattice_position,
)
from wattshed.operators.weather import CELL_KEY, celsius_grid
from wattshed.plans.run import Run, step
from wattshed.session import checkpoint


def load_region_codes(run: Run) -> DataFrame:
    """Return `region, region_code`, where the code is the join key for the energy balance and holiday data."""
    return run.source("region_layer").select("region", "region_code")


@step
def keyed_layer(run: Run, name: str) -> DataFrame:
    """Load the commune or urban layer, replacing `comuna` with the normalised join key `commune`."""
    return with_commune_key(run.source(name)).drop("comuna")


@step
def keyed_shapes(run: Run, name: str) -> DataFrame:
    """Load the same layer as `keyed_layer`, repartitioned to process its polygons in parallel."""
    return with_commune_key(run.spread_source(name)).drop("comuna")


@step
def commune_regions(run: Run) -> DataFrame:
    """Return `commune, region, region_code` for every commune in the layer."""
    return run.stage(
        map_codes(
            keyed_layer(run, "commune_layer").select("commune", "region"),
            load_region_codes(run),
        )
    )


@step
def located_communes(run: Run) -> DataFrame:
    """Return `commune, region, area_km2, x_m, y_m` for communes with a non-empty geometry."""
    shapes = keyed_shapes(run, "commune_layer").filter("size(geometry) > 0")
    return checkpoint(
        with_shape_metrics(shapes).select("commune", "region", "area_km2", "x_m", "y_m")
    )


def select_as_zones(df: DataFrame, level: str, *extra_columns: str) -> DataFrame:
    """Select `level, zone` and `extra_columns`, taking `zone` from the column named by `level`."""
    return df.selectExpr(f"'{level}' AS level", f"{level} AS zone", *extra_columns)


def load_zone_geometries(run: Run, level: str) -> DataFrame:
    """Return `level, zone, geometry` for all regions or all communes."""
    layer = (
        run.source("region_layer")
        if level == REGION
        else keyed_shapes(run, "commune_layer")
    )
    return select_as_zones(layer, level, "geometry")


def load_urban_areas(run: Run, levels: Sequence[str]) -> DataFrame:
    """Return `level, zone, urbano_id, geometry`, with one row per urban area and level."""
    layer = (
        keyed_shapes(run, "urban_layer")
        if COMMUNE in levels
        else run.spread_source("urban_layer")
    )
    return union_by_name(
        [select_as_zones(layer, level, "urbano_id", "geometry") for level in levels]
    )


def commune_area_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's polygon and hole counts, area and centroid in UTM zone 19S, and centroid in degrees."""
    return with_shape_metrics(
        keyed_shapes(Run(spark, data_dir), "commune_layer").select(
            "commune", "geometry"
        )
    )


def urban_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather cells that intersect each urban area, flagging those with any non-null temperature."""
    run = Run(spark, data_dir)
    cells = (
        celsius_grid(run.source("weather_grid"))
        .groupBy(*CELL_KEY)
        .agg(expr("count(temp_c) > 0 AS has_values"))
    )
    intersections = intersecting_cells(
        keyed_shapes(run, "urban_layer"), ["urbano_id", "commune", "region"]
    )
    urban_cells = intersections.join(with_lattice_position(cells), list(LATTICE))
    return urban_cells.select("urbano_id", *CELL_KEY, "commune", "region", "has_values")
