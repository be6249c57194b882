"""Compute hourly temperatures, lag features and calendar features for regions and communes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from wattshed.domain import (
    BOTH_LEVELS,
    CALENDAR_INPUTS,
    COMMUNE,
    REGION,
    TARGET_YEARS,
    TEMPERATURE_INPUTS,
    ZONE_KEYS,
)
from wattshed.functions.calendar import cyclic_features, in_months, in_years
from wattshed.functions.geometry import area_and_centroid, from_utm
from wattshed.functions.numbers import to_celsius
from wattshed.operators import embedding, weather
from wattshed.operators.calendar import resample, slice_series, with_day_flags
from wattshed.operators.joins import (
    fan_out,
    broadcast_if_small,
    cross_join_items,
    union_by_name,
)
from wattshed.operators.lags import has_all_lags, with_circular_lags, with_clock_lags
from wattshed.operators.weather import CELL_KEY
from wattshed.plans.demand import metered_communes
from wattshed.plans.run import Run, step
from wattshed.plans.territory import (
    select_as_zones,
    commune_regions,
    located_communes,
    load_region_codes,
    load_urban_areas,
    load_zone_geometries,
)
from wattshed.session import checkpoint, checkpoint_with_count
from wattshed.sources.archive import filter_by_files, refresh_file_summaries
from wattshed.sources.readers import locate_source
from wattshed.sources.tables import Table

# Config key for the path of a weather inventory table shared by a session's jobs. Defaults to the job's output folder.
INVENTORY_SETTING = "spark.wattshed.weather.inventory"

# Maximum number of zones interleaved in the output, small enough for zone names to stay dictionary-encoded.
ZONES_PER_CALENDAR = 256


@step
def _refresh_file_inventory(run: Run) -> DataFrame | None:
    """Refresh the persisted per-file grid inventory, reading only new files. Return None without a storage location."""
    path = run.spark.conf.get(INVENTORY_SETTING, None)
    if not (path or run.keeps_output):
        return None
    return refresh_file_summaries(
        Table(run.spark, path) if path else run.table("weather_inventory"),
        locate_source(run.spark, run.data_dir, "weather_grid")[0],
        run.source("weather_grid"),
        lambda df: weather.cell_inventory(weather.celsius_grid(df, "stamp"), "stamp"),
    )


@step
def _load_cell_inventory(run: Run) -> DataFrame:
    file_inventory = _refresh_file_inventory(run)
    return checkpoint(
        weather.cell_inventory(_read_grid(run))
        if file_inventory is None
        else weather.merge_inventories(file_inventory)
    )


def _read_grid_for_period(
    run: Run, period_filter: Callable[[str], Column]
) -> DataFrame:
    """Read the grid for the selected months, with predicate pushdown and, given a persisted inventory, file pruning."""
    raw_grid = run.source("weather_grid")
    file_inventory = _refresh_file_inventory(run)
    if file_inventory is not None:
        raw_grid = filter_by_files(
            raw_grid, file_inventory.filter(period_filter("month"))
        )
    return weather.celsius_grid(raw_grid).filter(period_filter("ts"))


def _read_grid(run: Run, years: Sequence[int] | None = None) -> DataFrame:
    if years is None:
        return weather.celsius_grid(run.source("weather_grid"))
    return _read_grid_for_period(run, lambda time_col: in_years(time_col, years))


def get_weather_hours(run: Run) -> DataFrame:
    """Return the distinct hourly timestamps (`ts`) in the weather archive."""
    return run.source("weather_grid").selectExpr("valid_time AS ts").distinct()


@step
def _build_zone_cells(run: Run, levels: tuple[str, ...]) -> DataFrame:
    def load_shapes() -> tuple[DataFrame, DataFrame]:
        return union_by_name(
            [load_zone_geometries(run, level) for level in levels]
        ), load_urban_areas(run, levels)

    masks, fallback_points, inventory = run.together(
        lambda: checkpoint(weather.build_urban_masks(*load_shapes())),
        lambda: checkpoint(weather.compute_fallback_points(*load_shapes())),
        lambda: _load_cell_inventory(run),
    )
    return checkpoint(weather.select_zone_cells(masks, fallback_points, inventory))


def compute_urban_temperatures(
    run: Run, levels: tuple[str, ...], years: Sequence[int] | None = None
) -> DataFrame:
    """Return `level, zone, ts, temp_c, method`, averaging each zone's temperature over its urban areas."""
    return weather.zonal_mean(_read_grid(run, years), _build_zone_cells(run, levels))


def compute_commune_centroids(run: Run) -> DataFrame:
    """Return each commune's centroid as `level, zone, lon, lat`."""
    centroids = load_zone_geometries(run, COMMUNE).withColumn(
        "centroid", area_and_centroid("geometry")
    )
    return centroids.selectExpr(*ZONE_KEYS, "centroid.x AS lon", "centroid.y AS lat")


@step
def _find_centroid_cells(run: Run) -> DataFrame:
    """Map each commune zone to the grid cell nearest its centroid."""
    centroids, inventory = run.together(
        lambda: checkpoint(compute_commune_centroids(run)),
        lambda: _load_cell_inventory(run),
    )
    return run.stage(weather.find_nearest_cells(centroids, ZONE_KEYS, inventory))


@step
def _find_commune_land_cells(run: Run) -> DataFrame:
    """Map each commune to its nearest land cell, which is used if its series needs repair."""
    centroids = (
        located_communes(run)
        .withColumn("centroid", from_utm("x_m", "y_m"))
        .select("commune", "centroid.*")
    )
    return checkpoint(
        weather.find_nearest_land_cells(
            checkpoint(centroids), ["commune"], _load_cell_inventory(run)
        )
    )


@step
def _get_metered_zones(run: Run, levels: tuple[str, ...]) -> DataFrame:
    communes = commune_regions(run).join(metered_communes(run), "commune", "left_semi")
    return broadcast_if_small(
        union_by_name([select_as_zones(communes, level) for level in levels]).distinct()
    )


@step
def _build_repaired_zone_cells(run: Run, levels: tuple[str, ...]) -> DataFrame:
    """Return the zone-to-cell mapping, substituting a land cell for communes with a gap anywhere in the archive."""
    if COMMUNE not in levels:
        return _build_zone_cells(run, levels)
    zone_cells, land_cells = run.together(
        lambda: _build_zone_cells(run, levels),
        lambda: select_as_zones(_find_commune_land_cells(run), COMMUNE, *CELL_KEY),
    )
    zones_with_gaps = weather.find_zones_with_gaps(
        zone_cells.filter(f"level = '{COMMUNE}'"), _load_cell_inventory(run)
    )
    return weather.apply_substitute_cells(
        zone_cells, land_cells.join(zones_with_gaps, list(ZONE_KEYS), "left_semi")
    )


def _prepare_training_inputs(
    run: Run, levels: tuple[str, ...], metered_only: bool, years: range | None
) -> tuple[DataFrame, DataFrame]:
    """Return the grid for `years` plus the lag lookback period, and the repaired zone-to-cell mapping."""

    def read_required_grid() -> DataFrame:
        if years is None:
            return _read_grid(run)
        (months,) = (
            weather.filter_cells_with_lookback(_build_zone_cells(run, levels), years)
            .agg(collect_set("month"))
            .first()
        )
        return _read_grid_for_period(run, lambda time_col: in_months(time_col, months))

    grid, cells, metered_zones = run.together(
        read_required_grid,
        lambda: _build_repaired_zone_cells(run, levels),
        lambda: _get_metered_zones(run, levels) if metered_only else None,
    )
    return grid, (
        cells.join(metered_zones, list(ZONE_KEYS), "semi") if metered_only else cells
    )


def compute_training_temperatures(
    run: Run, levels: tuple[str, ...], years: range | None = None
) -> DataFrame:
    """Return `level, zone, ts, temp_c` for all zones, with the commune series repaired.

    If `years` is given, reads only those years and the earlier months needed for their initial lags.
    """
    return weather.zonal_mean(
        *_prepare_training_inputs(run, levels, False, years)
    ).drop("method")


def training_curves(
    run: Run, levels: tuple[str, ...], years: range | None, metered_only: bool
) -> DataFrame:
    """Return the series from `compute_training_temperatures` as daily curves, optionally for metered zones only."""
    return weather.compute_zonal_daily_curves(
        *_prepare_training_inputs(run, levels, metered_only, years)
    )


def count_unmetered_hours(run: Run, levels: tuple[str, ...]) -> DataFrame:
    """Count `hours` and `lagged_hours` (hours with all lags) per month for each zone excluded by `metered_only`."""
    cells, metered_zones = run.together(
        lambda: _build_repaired_zone_cells(run, levels),
        lambda: _get_metered_zones(run, levels),
    )
    return weather.count_hours(
        cells.join(metered_zones, list(ZONE_KEYS), "left_anti"),
        _load_cell_inventory(run),
    )


def _build_lagged_series(
    load_series: Callable[[Sequence[int]], DataFrame],
    keys: Sequence[str],
    years: Sequence[int],
    wrap: bool,
) -> DataFrame:
    if wrap:
        return with_circular_lags(load_series(years), keys)
    return with_clock_lags(
        load_series([*years, *(year - 1 for year in years)]), keys
    ).filter(in_years("ts", years))


def centroid_lags(
    run: Run, years: Sequence[int], wrap: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the lags of the cells nearest the commune centroids, and the commune-to-cell mapping."""
    cells = _find_centroid_cells(run)
    return (
        _build_lagged_series(
            lambda years_to_read: weather.filter_grid_by_cells(
                _read_grid(run, years_to_read), cells
            ),
            CELL_KEY,
            years,
            wrap,
        ),
        cells,
    )


def reconstruction_lags(
    run: Run, level: str, years: Sequence[int], wrap: bool = True
) -> DataFrame:
    """Return temperature lags, using urban temperatures for regions and the centroid cell for communes.

    With `wrap`, lags for the first hours wrap around to the last values of `years`. Otherwise, lags come from
    the actual preceding hours, and rows with a missing lag are dropped.
    """
    if level == REGION:
        return _build_lagged_series(
            lambda years_to_read: compute_urban_temperatures(
                run, (REGION,), years_to_read
            ).drop("method"),
            ZONE_KEYS,
            years,
            wrap,
        )
    # Communes in the same cell have identical lags, so compute them once per cell and join them to the communes.
    return weather.join_cell_hours(*centroid_lags(run, years, wrap), len(years)).select(
        *ZONE_KEYS, "ts", *TEMPERATURE_INPUTS
    )


def _store_urban_temperatures(run: Run, level: str, table_name: str) -> DataFrame:
    series = compute_urban_temperatures(run, (level,)).selectExpr(
        f"zone AS {level}", "ts", "temp_c", "method"
    )
    unmatched_zones = load_zone_geometries(run, level).join(
        _build_zone_cells(run, (level,)), list(ZONE_KEYS), "left_anti"
    )
    stored, *_ = run.together(
        lambda: run.save(table_name, series),
        lambda: run.report(
            "absent_weather_months",
            weather.find_missing_months(_load_cell_inventory(run)),
        ),
        lambda: run.report(
            f"{level}s_without_weather",
            unmatched_zones.selectExpr("zone", "size(geometry) AS polygons"),
        ),
    )
    return stored


def region_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each region's hourly temperature, averaged over its urban areas.

    Reports months missing from the archive and regions with no temperature series.
    """
    return _store_urban_temperatures(
        Run(spark, data_dir, output_dir), REGION, "region_temperature"
    )


def commune_urban_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each commune's hourly temperature for training, averaged over its urban areas.

    Reports months missing from the archive and communes with no temperature series.
    """
    return _store_urban_temperatures(
        Run(spark, data_dir, output_dir), COMMUNE, "commune_urban_temperature"
    )


def commune_centroid_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
) -> DataFrame:
    """Store the temperature series of the cell nearest each commune's centroid, and report communes with no series."""
    run = Run(spark, data_dir, output_dir)
    cells = _find_centroid_cells(run)
    series = weather.join_cell_hours(
        weather.filter_grid_by_cells(_read_grid(run, years), cells), cells, len(years)
    )
    series = series.selectExpr("zone AS commune", "ts", *CELL_KEY, "temp_c")
    matched_zones = cells.join(
        _load_cell_inventory(run).filter(in_years("month", years)),
        list(CELL_KEY),
        "left_semi",
    )
    unmatched_zones = (
        load_zone_geometries(run, COMMUNE)
        .join(matched_zones, list(ZONE_KEYS), "left_anti")
        .select("zone")
    )
    stored, _ = run.together(
        lambda: run.save("commune_centroid_temperature", series),
        lambda: run.report("communes_without_centroid_weather", unmatched_zones),
    )
    return stored


def repair_stored_temperatures(run: Run, table: Table) -> DataFrame:
    """Repair a `commune, ts, temp_c, repaired` table keyed by commune, upserting only the affected communes.

    A series with a missing value is replaced with data from the nearest land cell. In all other series, values
    stored in kelvin are converted to Celsius.
    """
    stored = table.read()
    repair_cells = run.stage(
        weather.filter_cells_needing_repair(
            _find_commune_land_cells(run), stored, ["commune"]
        )
    )
    replacements = weather.resample_from_cells(
        stored, ["commune"], repair_cells, _read_grid(run)
    ).withColumn("repaired", lit(True))
    kelvin_communes = (
        stored.filter(f"temp_c > {weather.KELVIN_THRESHOLD}")
        .select("commune")
        .distinct()
    )
    rows_to_convert = stored.join(
        broadcast_if_small(kelvin_communes.join(repair_cells, "commune", "left_anti")),
        "commune",
        "left_semi",
    )
    table.upsert(
        replacements.unionByName(
            rows_to_convert.withColumn(
                "temp_c", to_celsius("temp_c", weather.KELVIN_THRESHOLD)
            )
        )
    )
    return table.read(stored.schema)


def repair_commune_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the commune temperatures, repair them in place, and report any remaining missing values."""
    run = Run(spark, data_dir, output_dir)
    table = run.table("commune_temperature", key=["commune"])

    def write_temperatures() -> None:
        series = compute_urban_temperatures(run, (COMMUNE,))
        table.replace(
            series.selectExpr("zone AS commune", "ts", "temp_c", "false AS repaired")
        )

    run.together(write_temperatures, lambda: _find_commune_land_cells(run))
    repaired = repair_stored_temperatures(run, table)
    run.report(
        "remaining_temperature_gaps",
        repaired.filter("temp_c IS NULL").groupBy("commune").count(),
    )
    return repaired


def temperature_lags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each zone's temperatures with seven lags. Rows with a missing lag are dropped and counted."""
    run = Run(spark, data_dir, output_dir)
    row_counts = Observation()
    lags = weather.compute_zonal_lags(
        *_prepare_training_inputs(run, BOTH_LEVELS, False, None)
    ).observe(
        row_counts,
        expr("count(*) AS hours"),
        expr(f"count_if(NOT ({has_all_lags()})) AS dropped"),
    )
    stored = run.save("temperature_lags", lags.filter(has_all_lags()))
    run.note("dropped_lag_rows", row_counts.get)
    return stored


def circular_temperature_lags(
    spark: SparkSession, data_dir: str, years: Sequence[int] = TARGET_YEARS
) -> DataFrame:
    """Return each zone's circular (wrap-around) lags for `years`, so that reconstruction drops no hours."""
    run = Run(spark, data_dir)
    return union_by_name(
        run.for_each(lambda level: reconstruction_lags(run, level, years), BOTH_LEVELS)
    )


def daily_commune_temperature(
    spark: SparkSession,
    data_dir: str,
    start: str = "2018-01-01 00:00:00",
    end: str = "2023-01-01 23:59:59",
    communes: Sequence[str] | None = None,
) -> DataFrame:
    """Resample repaired temperatures from `start` to `end` to daily means, for all communes or the given commune keys.

    Repairs are determined from the whole archive, but zone temperatures are computed only for the years in the period.
    """
    start_year, end_year = (
        spark.range(1)
        .select(*(F.year(lit(bound).cast("timestamp_ntz")) for bound in (start, end)))
        .first()
    )
    years = (
        range(start_year, end_year + 1)
        if start_year and end_year and start_year <= end_year
        else None
    )
    series = slice_series(
        compute_training_temperatures(Run(spark, data_dir), (COMMUNE,), years),
        start,
        end,
        "zone",
        communes,
    )
    daily_means = resample(
        series,
        ["zone"],
        "day",
        expr("count(temp_c) AS hours"),
        expr("avg(temp_c) AS mean_temp_c"),
    )
    return daily_means.selectExpr(
        "zone AS commune",
        "period_start AS day",
        "coalesce(hours, 0) AS hours",
        "mean_temp_c",
    )


def weather_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather archive's coverage by month, including missing months."""
    run = Run(spark, data_dir)
    return weather.compute_month_coverage(_read_grid(run), _load_cell_inventory(run))


def calendar_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store cyclic time features and regional day flags for every zone and every hour in the weather archive.

    Zones with the same region code share a calendar, so it is computed once per group of zones and then fanned out.
    A group's zones are adjacent within each hour, producing long runs of equal values that are cheap to write and read.
    """
    run = Run(spark, data_dir, output_dir)
    (hours, hour_count), communes = run.together(
        lambda: checkpoint_with_count(
            get_weather_hours(run).withColumns(cyclic_features("ts"))
        ),
        lambda: commune_regions(run),
    )
    zones = union_by_name(
        [
            select_as_zones(load_region_codes(run), REGION, "region_code"),
            select_as_zones(communes, COMMUNE, "region_code"),
        ]
    )
    # Wrapping the region code in a struct makes the join null-safe.
    zone_index = "row_number() OVER (PARTITION BY region_code ORDER BY level, zone) - 1"
    zones = zones.selectExpr(
        *ZONE_KEYS,
        f"struct(region_code, ({zone_index}) div {ZONES_PER_CALENDAR} AS part) AS calendar",
    )
    zone_groups = zones.select("calendar", "calendar.region_code").distinct()
    group_calendars = with_day_flags(
        cross_join_items(zone_groups, hours, "CAST(ts AS date)"),
        run.source("public_holidays"),
    )
    zone_calendars = fan_out(
        group_calendars,
        zones,
        ["calendar"],
        hour_count,
        spread_by="trunc(CAST(ts AS date), 'month')",
    )
    features = zone_calendars.select(*ZONE_KEYS, "ts", *CALENDAR_INPUTS)
    table = run.table("calendar_features", plain=CALENDAR_INPUTS)
    table.replace(features)
    return table.read(features.schema)


def false_neighbour_fractions(
    spark: SparkSession,
    data_dir: str,
    max_dimension: int = embedding.MAX_DIMENSION,
    level: str = REGION,
) -> DataFrame:
    """Compute the false nearest neighbour fraction of each zone's temperature series per embedding dimension."""
    series = compute_urban_temperatures(
        Run(spark, data_dir), (level,)
    ).withColumnRenamed("zone", level)
    return embedding.false_neighbour_shares(series, level, max_dimension)


def select_lag_depth(
    spark: SparkSession, data_dir: str, accepted: float = embedding.ACCEPTED_FRACTION
) -> DataFrame:
    """Select the smallest embedding dimension with an acceptable false nearest neighbour fraction across regions."""
    fractions = false_neighbour_fractions(spark, data_dir)
    return embedding.choose_dimension(fractions, accepted).withColumnRenamed(
        "series", "regions"
    )
