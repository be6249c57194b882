"""Aggregation of the hourly weather grid into temperature series per zone.

Cells are mapped to zones using a monthly inventory of the grid, which has about 700 times fewer rows. The inventory
stores hourly bitmasks, so it also shows which series have gaps and how many hours each loses. The hourly rows are
then scanned once and joined to that mapping.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, year

from wattshed.domain import LAG_DEPTH, ZONE_KEYS, sql_list
from wattshed.functions.calendar import add_hours, truncate_to_month, months_through
from wattshed.functions.geometry import area_and_centroid
from wattshed.functions.numbers import to_celsius
from wattshed.operators.curves import (
    explode_curve_to_hours,
    aggregate_to_curve,
    with_day_and_hour,
    with_start_and_hour,
)
from wattshed.operators.joins import (
    fan_out,
    broadcast_if_small,
    replace_columns,
    estimate_task_count,
)
from wattshed.operators.lags import lags_at_hour, with_lookback
from wattshed.operators.nearest import nearest_sites
from wattshed.operators.shapes import LATTICE, intersecting_cells, with_lattice_position
from wattshed.session import checkpoint

CELL_KEY = ("latitude", "longitude")

# Distinguishes the units: air temperatures are always below this value in Celsius and above it in kelvin.
KELVIN_THRESHOLD = 100

_MAX_MONTH_HOURS = 31 * 24
_MAX_YEAR_HOURS = 366 * 24

# Number of 64-bit words in a bitmask with one bit per hour of a month.
_MASK_WORDS = 12

# The cell mapping rarely changes, so it is stored once per 64-month block (`era`) to stay small enough to broadcast.
_MONTH_INDEX = "(12 * year(month) + month(month))"
_MONTH_BLOCK = f"shiftright({_MONTH_INDEX}, 6) AS era"
_IN_MONTH_MASK = f"getbit(months, {_MONTH_INDEX} & 63) = 1"
_MONTH_BLOCK_DAYS = 64 * 31

_MEAN_TEMP = "avg(IF(gives_values, temp_c, NULL))"
_HOURS_OF_MONTH = "24 * day(last_day(month))"
_ZONE_MONTH_WINDOW = f"OVER (PARTITION BY {sql_list(ZONE_KEYS)}, month)"


def celsius_grid(grid: DataFrame, *keep: str) -> DataFrame:
    """Normalise the raw grid to `latitude, longitude, ts, month, temp_c` and `keep`, with missing values as null."""
    columns = {
        "ts": expr("valid_time"),
        "month": truncate_to_month("valid_time"),
        "temp_c": to_celsius("t2m"),
    }
    return grid.withColumns(columns).select(*CELL_KEY, *columns, *keep)


def cell_inventory(grid: DataFrame, *partition_cols: str) -> DataFrame:
    """Build bitmasks of the present (`hours`) and non-null (`known`) hours per cell and month.

    The count and first timestamp of each are included. Rows are also grouped by `partition_cols`;
    use `merge_inventories` to combine those partial results.
    """
    # Pre-aggregate to daily bitmasks, so that the multi-word monthly bitmasks are updated only once per day.
    daily_df = (
        with_day_and_hour(grid)
        .groupBy(*partition_cols, *CELL_KEY, "day")
        .agg(
            expr("bit_or(shiftleft(1L, hour)) AS hours"),
            expr("bit_or(shiftleft(bigint(temp_c IS NOT NULL), hour)) AS known"),
            expr("min(ts) AS first_ts"),
            expr("min(ts) FILTER (WHERE temp_c IS NOT NULL) AS first_known_ts"),
        )
    )
    # A day's bits may overflow into the next word.
    bit_offset = "24 * (day(day) - 1)"
    offsets_df = daily_df.selectExpr(
        "*", f"{bit_offset} div 64 AS word", f"{bit_offset} % 64 AS shift"
    )

    def build_month_mask(mask_col: str) -> Column:
        shifted = f"shiftleft({mask_col}, shift)"
        overflow = f"shiftright(shiftright({mask_col}, 1), 63 - shift)"
        words = (
            f"bit_or(IF(word = {n}, {shifted}, IF(word = {n - 1}, {overflow}, 0)))"
            for n in range(_MASK_WORDS)
        )
        return expr(f"array({sql_list(words)}) AS {mask_col}")

    first_ts_aggs = (
        F.min(column).alias(column) for column in ("first_ts", "first_known_ts")
    )
    by_month = offsets_df.groupBy(
        *partition_cols, *CELL_KEY, truncate_to_month("day").alias("month")
    )
    return _with_hour_counts(
        by_month.agg(*map(build_month_mask, ("hours", "known")), *first_ts_aggs)
    )


def merge_inventories(partials_df: DataFrame) -> DataFrame:
    """Merge partial inventories of the grid into one, counting overlapping hours once."""
    first_ts_aggs = (
        F.min(column).alias(column) for column in ("first_ts", "first_known_ts")
    )
    return _with_hour_counts(
        partials_df.dropna(subset="month")
        .groupBy(*CELL_KEY, "month")
        .agg(*map(_union_masks, ("hours", "known")), *first_ts_aggs)
    )


def _union_masks(mask: str, wanted: str = "true") -> Column:
    words = (f"bit_or(IF({wanted}, {mask}[{word}], 0))" for word in range(_MASK_WORDS))
    return expr(f"array({sql_list(words)}) AS {mask}")


def _bit_count_sql(mask: str) -> str:
    return f"aggregate({mask}, 0L, (bits, word) -> bits + bit_count(word))"


def _with_hour_counts(masks_df: DataFrame) -> DataFrame:
    count_exprs = (
        f"{_bit_count_sql('hours')} AS row_count",
        f"{_bit_count_sql('known')} AS known_values",
    )
    return with_lattice_position(masks_df.selectExpr("*", *count_exprs))


def find_nearest_cells(
    points: DataFrame, keys: Sequence[str], cells: DataFrame
) -> DataFrame:
    """Return `keys` with the cell nearest to their `lon, lat`, breaking ties by lower latitude, then longitude."""
    sites_df = cells.select(*CELL_KEY).distinct()
    nearest_df = nearest_sites(
        points.selectExpr(f"struct({sql_list(keys)}) AS point", "lon AS x", "lat AS y"),
        sites_df.selectExpr(
            f"struct({sql_list(CELL_KEY)}) AS site", "longitude AS x", "latitude AS y"
        ),
    )
    return nearest_df.select("point.*", "site.*")


def find_nearest_land_cells(
    points: DataFrame, keys: Sequence[str], inventory_df: DataFrame
) -> DataFrame:
    """Return `keys` with the nearest cell that has a value at the archive's first hour, or null if there is none."""
    land_cells_df = inventory_df.filter(
        col("first_known_ts") == inventory_df.agg(F.min("first_ts")).scalar()
    )
    return points.select(*keys).join(
        find_nearest_cells(points, keys, land_cells_df), list(keys), "left"
    )


def compute_fallback_points(
    zones_df: DataFrame, urban_areas_df: DataFrame
) -> DataFrame:
    """Return the centroid of each zone's first urban area, or of the zone itself if that area is missing or empty."""
    centroid = area_and_centroid("geometry")
    first_area = urban_areas_df.withColumn("centroid", centroid).groupBy(*ZONE_KEYS)
    first_area = first_area.agg(expr("min_by(centroid, urbano_id) AS urban"))
    return (
        zones_df.select(*ZONE_KEYS, centroid.alias("own"))
        .join(first_area, list(ZONE_KEYS), "left")
        .selectExpr(
            *ZONE_KEYS,
            "coalesce(urban.x, own.x) AS lon",
            "coalesce(urban.y, own.y) AS lat",
        )
    )


def build_urban_masks(zones_df: DataFrame, urban_areas_df: DataFrame) -> DataFrame:
    """Return the distinct lattice cells that intersect each zone's urban areas."""
    urban_cells_df = (
        intersecting_cells(urban_areas_df, [*ZONE_KEYS, "urbano_id"])
        .drop("urbano_id")
        .distinct()
    )
    return urban_cells_df.join(
        zones_df.select(*ZONE_KEYS), list(ZONE_KEYS), "left_semi"
    )


def select_zone_cells(
    masks_df: DataFrame, fallback_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Select the source cells for each zone and month, recording the selection `method`.

    Demand depends on the weather in populated areas, so a zone uses its urban `mask`. In months when
    no cell in the mask has a value, it uses the single cell `nearest` to its fallback point.
    """
    nearest_df = with_lattice_position(
        find_nearest_cells(fallback_df, ZONE_KEYS, inventory_df)
    ).selectExpr(*ZONE_KEYS, *LATTICE, "'nearest'")
    candidates_df = masks_df.selectExpr(*ZONE_KEYS, *LATTICE, "'mask' AS method").union(
        nearest_df
    )
    return (
        candidates_df.join(inventory_df, list(LATTICE))
        .withColumn(
            "mask_has_values",
            expr(f"bool_or(method = 'mask' AND known_values > 0) {_ZONE_MONTH_WINDOW}"),
        )
        .filter("mask_has_values = (method = 'mask')")
        .selectExpr(
            *ZONE_KEYS,
            "month",
            *CELL_KEY,
            "method",
            "row_count",
            f"bit_xor(xxhash64({sql_list(LATTICE)})) {_ZONE_MONTH_WINDOW} AS footprint",
            "true AS gives_hours",
            "true AS gives_values",
        )
    )


def filter_cells_with_lookback(
    chosen: DataFrame, years: range, depth: int = LAG_DEPTH
) -> DataFrame:
    """Filter the selected cells to `years`, plus enough earlier months to give each zone `depth` lookback rows."""
    start_date = date(years[0], 1, 1)
    prior_months_df = (
        chosen.filter(col("month") < start_date)
        .groupBy(*ZONE_KEYS, "month")
        .agg(expr("max(row_count) AS hours"))
    )
    later_hours = f"sum(hours) OVER (PARTITION BY {sql_list(ZONE_KEYS)} ORDER BY month DESC) - hours AS later_hours"
    lookback_df = (
        prior_months_df.selectExpr("*", later_hours)
        .filter(f"later_hours < {depth}")
        .select(*ZONE_KEYS, "month")
    )
    in_range_df = chosen.filter(year("month").between(years[0], years[-1]))
    return in_range_df.unionByName(
        chosen.join(lookback_df, [*ZONE_KEYS, "month"], "left_semi")
    )


def zonal_mean(
    grid: DataFrame, chosen: DataFrame, by_period: bool = False
) -> DataFrame:
    """Return `level, zone, ts, temp_c, method`: the unweighted mean of non-null values in each zone's selected cells.

    `footprint` is a 64-bit hash of a zone's set of cells. Each footprint is averaged once and then
    fanned out to its zones, so even a cell shared by a third of all zones causes no skew. Means are shuffled as
    daily curves and exploded to hours only after the last shuffle. With `by_period`, the result is
    range-partitioned by time, which suits writing output partitioned by month.
    """
    daily_df = _compute_footprint_daily_curves(with_start_and_hour(grid), chosen)
    if by_period:
        estimated_rows = (
            _MAX_MONTH_HOURS * chosen.select(*ZONE_KEYS, "month").distinct().count()
        )
        daily_df = daily_df.repartitionByRange(
            estimate_task_count(grid.sparkSession, estimated_rows), "day", "footprint"
        )
    return explode_curve_to_hours(
        _join_footprints_to_zones(daily_df, chosen, "method"), "temp_c"
    ).select(*ZONE_KEYS, "ts", "temp_c", "method")


def compute_zonal_daily_curves(grid: DataFrame, chosen: DataFrame) -> DataFrame:
    """Compute `zonal_mean` as `level, zone, day, curve`, with `hours` as a bitmask of the hours present."""
    masked_curve = (
        "transform(curve, (temp_c, hour) -> IF(getbit(hours, hour) = 1, temp_c, NULL))"
    )
    curve_expr = f"IF(bit_count(hours) = 24, curve, {masked_curve}) AS curve"
    return _join_footprints_to_zones(
        _compute_footprint_daily_curves(with_day_and_hour(grid), chosen), chosen
    ).selectExpr(*ZONE_KEYS, "day", curve_expr, "hours")


def compute_zonal_lags(grid: DataFrame, chosen: DataFrame) -> DataFrame:
    """Compute the row-based lags of `zonal_mean` from daily curves.

    Zones with the same footprint in every month have identical series, so lags are computed once, for the first zone.
    """
    by_zone = (
        chosen.select(*ZONE_KEYS, "footprint", "month").distinct().groupBy(*ZONE_KEYS)
    )
    zone_digests_df = checkpoint(
        by_zone.agg(expr("bit_xor(xxhash64(footprint, month)) AS digest"))
    )
    first_zones_df = broadcast_if_small(
        zone_digests_df.groupBy("digest")
        .agg(F.min(struct(*ZONE_KEYS)).alias("at"))
        .select("digest", "at.*")
    )
    daily_df = (
        compute_zonal_daily_curves(
            grid, chosen.join(first_zones_df, list(ZONE_KEYS), "left_semi")
        )
        .join(first_zones_df, list(ZONE_KEYS))
        .drop(*ZONE_KEYS)
    )
    max_days = 31 * chosen.select("month").distinct().count()
    lookback_df = with_lookback(
        daily_df.withColumnRenamed("day", "ts"), ["digest"]
    ).withColumnRenamed("ts", "day")
    zone_days_df = fan_out(
        lookback_df,
        zone_digests_df,
        ["digest"],
        max_days,
        spread_by="trunc(day, 'month')",
    )
    hourly_df = zone_days_df.selectExpr("*", "explode(sequence(0, 23)) AS hour").filter(
        "getbit(hours, hour) = 1"
    )
    return hourly_df.withColumn("ts", add_hours("day", "hour")).selectExpr(
        *ZONE_KEYS, "ts", *lags_at_hour()
    )


def find_zones_with_gaps(chosen: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return the zones whose `zonal_mean` contains a null, without scanning the grid."""
    gaps_df = _compute_footprint_hour_masks(chosen, inventory_df).filter(
        "contains(known, '0')"
    )
    return (
        chosen.join(gaps_df, ["footprint", "month"], "left_semi")
        .select(*ZONE_KEYS)
        .distinct()
    )


def count_hours(
    chosen: DataFrame, inventory_df: DataFrame, depth: int = LAG_DEPTH
) -> DataFrame:
    """Count the `hours` of `zonal_mean` per zone and month, and as `lagged_hours` those with a value and all row lags.

    The grid is not scanned. A regex runs over each month's `known` bit string, prefixed with the tail of prior months.
    """
    hour_masks_df = _compute_footprint_hour_masks(chosen, inventory_df)
    lookback_window = f"OVER (PARTITION BY {sql_list(ZONE_KEYS)} ORDER BY month ROWS BETWEEN {depth} PRECEDING AND 1 PRECEDING)"
    lookback_bits = (
        f"right(concat_ws('', collect_list(known) {lookback_window}), {depth})"
    )
    zone_months_df = (
        chosen.select("footprint", "month", *ZONE_KEYS)
        .distinct()
        .join(hour_masks_df, ["footprint", "month"])
    )
    lagged_hours = (
        f"regexp_count({lookback_bits} || known, '(?<=1{{{depth}}})1') AS lagged_hours"
    )
    return zone_months_df.selectExpr(
        *ZONE_KEYS, "month", "length(known) AS hours", lagged_hours
    )


def _get_footprint_cells(chosen: DataFrame) -> DataFrame:
    return chosen.select(
        "footprint", "month", *CELL_KEY, "gives_hours", "gives_values"
    ).distinct()


def _compute_footprint_hour_masks(
    chosen: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Build the bit string `known` per `footprint` and `month`: for each hour present, 1 if non-null and 0 if null."""
    by_footprint = (
        _get_footprint_cells(chosen)
        .join(inventory_df, [*CELL_KEY, "month"])
        .groupBy("footprint", "month")
    )
    masks_df = by_footprint.agg(
        _union_masks("hours", "gives_hours"), _union_masks("known", "gives_values")
    )
    hour_flag = "IF(getbit(hours[hour div 64], hour % 64) = 1, string(getbit(known[hour div 64], hour % 64)), '')"
    bit_string = f"array_join(transform(sequence(0, {_MAX_MONTH_HOURS - 1}), hour -> {hour_flag}), '')"
    all_ones = f"repeat('1', int({_bit_count_sql('hours')}))"
    return masks_df.selectExpr(
        "footprint", "month", f"IF(known = hours, {all_ones}, {bit_string}) AS known"
    )


def _group_months_by_era(monthly_df: DataFrame) -> DataFrame:
    """Collapse rows that differ only in `month` into one row per `era`, with a `months` bitmask."""
    by_era = monthly_df.groupBy(*monthly_df.drop("month").columns, expr(_MONTH_BLOCK))
    return by_era.agg(expr(f"bit_or(shiftleft(1L, {_MONTH_INDEX} & 63)) AS months"))


def _compute_footprint_daily_curves(
    hourly_grid_df: DataFrame, chosen: DataFrame
) -> DataFrame:
    """Compute the `curve` of hourly means and the `hours` bitmask per `footprint` and `day`."""
    joined_df = hourly_grid_df.selectExpr("*", _MONTH_BLOCK).join(
        broadcast_if_small(_group_months_by_era(_get_footprint_cells(chosen))),
        [*CELL_KEY, "era"],
    )
    by_day = joined_df.filter(_IN_MONTH_MASK).groupBy("footprint", "month", "day")
    return by_day.agg(
        aggregate_to_curve(_MEAN_TEMP),
        expr("bit_or(shiftleft(int(gives_hours), hour)) AS hours"),
    )


def _join_footprints_to_zones(
    daily_df: DataFrame, chosen: DataFrame, *keep: str
) -> DataFrame:
    zone_footprints_df = _group_months_by_era(
        chosen.select("footprint", "month", *ZONE_KEYS, *keep)
    )
    return fan_out(
        daily_df.selectExpr("*", _MONTH_BLOCK),
        zone_footprints_df,
        ["footprint", "era"],
        _MONTH_BLOCK_DAYS,
    ).filter(_IN_MONTH_MASK)


def apply_substitute_cells(chosen: DataFrame, cells: DataFrame) -> DataFrame:
    """Remap each zone in `cells` to take all its values from its substitute cell while keeping its own timestamps."""
    substitutes_df = broadcast_if_small(
        cells.selectExpr(*ZONE_KEYS, f"struct({sql_list(CELL_KEY)}) AS substitute")
    )
    joined_df = chosen.join(substitutes_df, list(ZONE_KEYS), "left")
    joined_df = joined_df.withColumn(
        "footprint", expr("xxhash64(footprint, substitute IS NULL, substitute)")
    )
    common_cols = (*ZONE_KEYS, "month", "method", "footprint")
    original_df = joined_df.selectExpr(
        *common_cols,
        *CELL_KEY,
        "true AS gives_hours",
        "substitute IS NULL AS gives_values",
    )
    return original_df.union(
        joined_df.filter("substitute IS NOT NULL").selectExpr(
            *common_cols, "substitute.*", "false", "true"
        )
    )


def filter_cells_needing_repair(
    cells: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `cells` whose series contains a null `temp_c`."""
    return cells.join(
        series_df.filter("temp_c IS NULL").select(*keys).distinct(),
        list(keys),
        "left_semi",
    )


def filter_grid_by_cells(grid: DataFrame, cells: DataFrame) -> DataFrame:
    """Return `latitude, longitude, ts, temp_c` for only the grid cells listed in `cells`."""
    return grid.select(*CELL_KEY, "ts", "temp_c").join(
        broadcast_if_small(cells.select(*CELL_KEY).distinct()),
        list(CELL_KEY),
        "left_semi",
    )


def join_cell_hours(
    cell_hours_df: DataFrame, cells: DataFrame, years: int
) -> DataFrame:
    """Join each row of `cells` to its cell's hourly rows, which span `years` years, avoiding skew on shared cells."""
    # Join on integer lattice positions: Spark normalises floating-point join keys, which would add a shuffle
    # and coalesce the small partitions.
    hourly_df = with_lattice_position(cell_hours_df)
    targets_df = with_lattice_position(cells).drop(*CELL_KEY)
    return fan_out(
        hourly_df,
        targets_df,
        LATTICE,
        years * _MAX_YEAR_HOURS,
        spread_by="CAST(ts AS date)",
    ).drop(*LATTICE)


def join_cell_hours_by_month(
    cell_hours_df: DataFrame, cell_months_df: DataFrame
) -> DataFrame:
    """Like `join_cell_hours`, but also keyed on `month`, so monthly columns carry over without another join."""
    hourly_df = with_lattice_position(cell_hours_df).withColumn(
        "month", truncate_to_month("ts")
    )
    targets_df = with_lattice_position(cell_months_df).drop(*CELL_KEY)
    return fan_out(
        hourly_df,
        targets_df,
        [*LATTICE, "month"],
        _MAX_MONTH_HOURS,
        spread_by="CAST(ts AS date)",
    ).drop(*LATTICE, *CELL_KEY)


def resample_from_cells(
    series_df: DataFrame, keys: Sequence[str], cells: DataFrame, grid: DataFrame
) -> DataFrame:
    """Return the hourly rows of each series listed in `cells`, with every `temp_c` taken from that series' cell."""
    hourly_df = with_start_and_hour(
        series_df.select(*keys, "ts").join(broadcast_if_small(cells), list(keys))
    )
    # Join both sides at daily grain. Counting the rows per hour preserves duplicate timestamps in a series.
    row_counts_df = (
        hourly_df.groupBy(*keys, *CELL_KEY, "day")
        .agg(aggregate_to_curve("count(*)"))
        .withColumnRenamed("curve", "copies")
    )
    cell_curves_df = (
        with_start_and_hour(filter_grid_by_cells(grid, cells))
        .groupBy(*CELL_KEY, "day")
        .agg(aggregate_to_curve("max(temp_c)"))
    )
    daily_df = replace_columns(
        row_counts_df.withColumn("curve", lit(None)),
        cell_curves_df.hint("merge"),
        [*CELL_KEY, "day"],
        ["curve"],
    )
    hourly_df = daily_df.selectExpr("*", "posexplode(copies) AS (hour, times)")
    repeated_df = hourly_df.selectExpr(
        "*", "explode(array_repeat(curve[hour], int(times))) AS temp_c"
    )
    return repeated_df.select(*keys, add_hours("day", "hour").alias("ts"), "temp_c")


def _generate_archive_months(inventory_df: DataFrame) -> DataFrame:
    bounds_df = inventory_df.agg(
        expr("min(month) AS first"), expr("max(month) AS last")
    )
    return bounds_df.select(explode(months_through("first", "last")).alias("month"))


def find_missing_months(inventory_df: DataFrame) -> DataFrame:
    """Return the months within the archive's date range that have no rows."""
    return _generate_archive_months(inventory_df).join(
        inventory_df.select("month").distinct(), "month", "left_anti"
    )


def compute_month_coverage(grid: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Compute coverage statistics for every month in the archive's date range, including missing months."""
    months_df = _generate_archive_months(inventory_df)
    hour_counts_df = (
        grid.select("ts")
        .distinct()
        .groupBy(truncate_to_month("ts").alias("month"))
        .agg(expr("count(*) AS hours"))
    )
    cell_stats_df = inventory_df.groupBy("month").agg(
        expr("count(*) AS cells"),
        expr("count_if(known_values = 0) AS empty_cells"),
        expr("sum(row_count - known_values) AS missing_values"),
    )
    coverage_df = (
        months_df.join(hour_counts_df, "month", "left")
        .join(cell_stats_df, "month", "left")
        .fillna(0)
    )
    return coverage_df.selectExpr(
        "month",
        "hours > 0 AS present",
        "hours",
        f"{_HOURS_OF_MONTH} AS expected_hours",
        "cells",
        "empty_cells",
        "missing_values",
    )
