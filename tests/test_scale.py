"""Scalability tests for query plans and session configuration: scans, shuffles, skew and storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    make_box_ring,
    hour,
    physical_plan,
    rows,
    run_sql,
    get_shuffle_columns,
    write_source,
)
from wattshed import sql
from wattshed.domain import BOTH_LEVELS, COMMUNE, REGION, ZONE_KEYS, sector_columns
from wattshed.operators import joins
from wattshed.operators.lags import has_all_lags, with_circular_lags, with_row_lags
from wattshed.operators.trends import resolve_shares
from wattshed.operators.weather import (
    CELL_KEY,
    join_cell_hours,
    resample_from_cells,
    zonal_mean,
)
from wattshed.plans import (
    audits,
    backtest,
    demand,
    features,
    ledger,
    reconstruction,
    run,
    weather,
)
from wattshed.plans.run import Run
from wattshed.session import checkpoint, get_shared_dir
from wattshed.sources.tables import Table

HOURLY_SOURCES = ("commune_demand", "weather_grid")


def test_load_is_pruned_filtered_and_partially_aggregated_before_single_shuffle(
    spark, data_dir
):
    plan = physical_plan(demand.commune_load(Run(spark, data_dir), [2021]))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan
    assert "barra_id" not in plan and "GreaterThanOrEqual(valid_time" in plan


def test_grid_is_scanned_once_for_means_and_lags(spark, data_dir):
    series = weather.compute_urban_temperatures(Run(spark, data_dir), (REGION,))
    plan = physical_plan(with_circular_lags(series, ZONE_KEYS))
    assert plan.count("t2m:double") == 1 and "partial_avg" in plan
    assert plan.count("Exchange hashpartitioning(level") == 1 and "Python" not in plan


def test_feature_assembly_scans_demand_once_and_grid_twice(
    spark, data_dir, monkeypatch
):
    original_read = run.read_source
    row_counters = {name: spark.sparkContext.accumulator(0) for name in HOURLY_SOURCES}

    def read_and_count(session, source_dir: str, name: str) -> DataFrame:
        df = original_read(session, source_dir, name)
        counter = row_counters.get(name)
        if counter is None:
            return df
        return df.mapInArrow(
            lambda batches: (counter.add(len(batch)) or batch for batch in batches),
            df.schema,
        )

    monkeypatch.setattr(run, "read_source", read_and_count)
    features.assemble_features(spark, data_dir)
    scans = {
        name: counter.value / original_read(spark, data_dir, name).count()
        for name, counter in row_counters.items()
    }
    assert scans == {"commune_demand": 1, "weather_grid": 2}


def test_bucketed_load_temperature_join_and_lags_need_no_shuffle(spark, data_dir):
    plan = physical_plan(
        features.build_lagged_hourly_features(Run(spark, data_dir), BOTH_LEVELS)
    )
    assert (
        plan.count("Bucketed: true") == 3
        and "Window" in plan
        and "Exchange" not in plan
    )


def test_yearly_audit_scans_meter_readings_once(spark, data_dir):
    assert (
        physical_plan(audits.panel_year_completeness(spark, data_dir)).count("FileScan")
        == 1
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcast joins to simulate tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job", [backtest.backtest_sector_demand, ledger.project_commune_ledger]
)
def test_results_do_not_depend_on_broadcasting(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_sql(data_dir, sql.build_job_sql(job.__name__))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_hourly_rows_are_exploded_after_all_shuffles_sorts_and_joins(spark, data_dir):
    hourly_plan, daily_plan = physical_plan(
        features.metered_hours(Run(spark, data_dir), (REGION,))
    ).split("Generate explode")
    assert all(
        node in daily_plan and node not in hourly_plan
        for node in ("Exchange", "Sort", "Window", "Join")
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_reconstruction_shuffles_hourly_rows_per_cell_not_per_commune(spark, data_dir):
    shuffles = get_shuffle_columns(
        reconstruction.predict_with_pretrained_model(
            Run(spark, data_dir), COMMUNE, (2024,)
        )
    )
    assert any("temp_lag7" in columns for columns in shuffles)
    assert not any({"zone", "temp_lag0"} <= columns for columns in shuffles)


def test_training_matrix_shuffle_excludes_cyclic_features(spark, data_dir, monkeypatch):
    written, original_replace = {}, Table.replace

    def capture_replace(table: Table, df: DataFrame, label: str = "") -> None:
        written[table.path.rsplit("/")[-1]] = df
        original_replace(table, df, label)

    monkeypatch.setattr(Table, "replace", capture_replace)
    features.global_training_set(spark, data_dir)
    (shuffled_columns,) = get_shuffle_columns(written["global_training_matrix"])
    assert "temp_lag0" in shuffled_columns and "hour_sin" not in shuffled_columns


def test_cell_mapping_spanning_many_months_does_not_shuffle_hourly_rows(
    spark, monkeypatch
):
    """The zone maps to a different cell every third month, and its readings are at half past the hour."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    months = spark.range(100).selectExpr(
        "id", "add_months(DATE '2016-01-01', int(id)) AS month", "0D AS latitude"
    )
    ts = "make_timestamp_ntz(year(month), month(month), 2, 5, 30, 0) AS ts"
    grid = months.selectExpr("*", "explode(array(0D, 1D)) AS longitude", ts).withColumn(
        "temp_c", col("longitude")
    )
    flags = [
        "'commune' AS level",
        "'a' AS zone",
        "'mask' AS method",
        "true AS gives_hours",
        "true AS gives_values",
    ]
    zone_cells = months.selectExpr(
        "*",
        "double(id % 3 = 0) AS longitude",
        "bigint(id % 3 = 0) AS footprint",
        *flags,
    )
    means = zonal_mean(grid, zone_cells)
    assert not any("ts" in columns for columns in get_shuffle_columns(means))
    assert rows(means, "ts", "temp_c") == rows(zone_cells.selectExpr(ts, "longitude"))


def test_stored_lags_are_built_from_daily_rows_and_match_hourly_lags(
    spark, data_dir, monkeypatch
):
    saved_dfs, original_save = [], Run.save
    monkeypatch.setattr(
        Run,
        "save",
        lambda self, name, df: saved_dfs.append(df) or original_save(self, name, df),
    )
    stored = weather.temperature_lags(spark, data_dir)
    assert not any("temp_c" in columns for columns in get_shuffle_columns(*saved_dfs))
    hourly_lags = with_row_lags(
        weather.compute_training_temperatures(Run(spark, data_dir), BOTH_LEVELS),
        ZONE_KEYS,
    )
    assert_same_rows(stored, hourly_lags.filter(has_all_lags()).toArrow())


def test_resampling_keeps_all_rows_of_mapped_communes_without_hourly_shuffle(frame):
    series = [
        ("a", hour(0), None),
        ("a", hour(0), 1.0),
        ("a", hour(30), 2.0),
        ("b", hour(0), 3.0),
    ]
    series = frame(series, "commune string, ts timestamp_ntz, temp_c double")
    cells = frame(
        [("a", 1.0, 2.0)], "commune string, latitude double, longitude double"
    )
    grid = [(1.0, 2.0, hour(0), 7.0), (1.0, 2.0, hour(1), 8.0)]
    grid = frame(
        grid, "latitude double, longitude double, ts timestamp_ntz, temp_c double"
    )
    resampled = resample_from_cells(series, ["commune"], cells, grid)
    assert not any("ts" in columns for columns in get_shuffle_columns(resampled))
    assert rows(resampled) == [
        ("a", hour(0), 7.0),
        ("a", hour(0), 7.0),
        ("a", hour(30), None),
    ]


def test_upsert_with_few_keys_does_not_shuffle_existing_rows(spark):
    existing, updates = (
        spark.range(count).selectExpr("id % 7 AS key", "id AS value")
        for count in (10**9, 10**7)
    )
    assert not any(
        "value" in columns
        for columns in get_shuffle_columns(
            joins.upsert_rows(existing, updates, ["key"])
        )
    )


def test_fan_out_join_scales_partition_count_with_output_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    hourly_df = spark.range(1000).selectExpr("id % 1 AS key", "id")
    lookup_df = spark.range(10).selectExpr("id % 1 AS key", "id AS taker")
    joined_df = joins.fan_out(hourly_df, lookup_df, ["key"], 1000, spread_by="id")
    assert joined_df.count() == 10_000 and joined_df.rdd.getNumPartitions() >= 100


def max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_hot_cell_or_donor_key_does_not_skew_partitions(
    spark, request, monkeypatch, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    zones = spark.range(300).selectExpr(
        "'commune' AS level", "string(id) AS zone", "if(id < 100, 0, id) AS site"
    )
    sites = spark.range(0, 300 * 96, numPartitions=1).selectExpr(
        "id div 96 AS site", "int(id % 96) AS step"
    )
    cell = ["0D AS latitude", "double(site) AS longitude"]
    january = "DATE '2024-01-01' AS month"
    ts = "make_timestamp_ntz(2024, 1, 1 + step div 4, step % 4, 0, 0) AS ts"
    grid = checkpoint(sites.selectExpr(*cell, january, ts, "1D AS temp_c"))
    flags = ["'mask' AS method", "true AS gives_hours", "true AS gives_values"]
    zone_cells = checkpoint(
        zones.selectExpr(*ZONE_KEYS, *cell, january, "site AS footprint", *flags)
    )
    energy = [f"1D AS {column}" for column in (*sector_columns("mwh"), "zone_share")]
    history = sites.selectExpr(
        "string(site) AS source",
        "add_months(DATE '2014-01-01', step) AS month",
        *energy,
    )
    requests = zones.selectExpr("zone", "2025 AS year", "string(site) AS source")

    joined_df = join_cell_hours(grid, zone_cells.select(*ZONE_KEYS, *CELL_KEY), years=1)
    assert joined_df.count() == 300 * 96 and max_task_share(joined_df) < 0.25
    assert max_task_share(resolve_shares(requests, history)) < 0.25
    if not broadcasts:
        assert max_task_share(zonal_mean(grid, zone_cells)) < 0.25


@pytest.mark.usefixtures("nothing_is_small")
def test_readings_are_not_shuffled_by_raw_commune_name(spark, data_dir):
    for result in (
        demand.commune_load(Run(spark, data_dir)),
        audits.approx_panel_profile(spark, data_dir),
    ):
        plan = physical_plan(result)
        assert plan.count("Exchange") == 1 and "hashpartitioning(comuna" not in plan


def test_year_filter_is_pushed_down_with_lag_lookback(spark, tmp_path):
    """December is missing and November has only three hours, so the first lags of 2021 look back to October."""
    hour_counts = {
        "2019-05-01": 9,
        "2020-10-01": 9,
        "2020-11-01": 3,
        "2021-01-01": 9,
        "2022-01-01": 9,
    }
    hours = [
        hour(n, start) for start, count in hour_counts.items() for n in range(count)
    ]
    write_source(
        tmp_path,
        "weather_grid",
        [(ts, -33.0, -70.0, 273.15 + n) for n, ts in enumerate(hours)],
    )
    write_source(
        tmp_path,
        "region_layer",
        [(1, "NORTE", "N", True, [[make_box_ring(-70.01, -33.01, -69.99, -32.99)]])],
    )
    write_source(tmp_path, "urban_layer", [])
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    series = weather.compute_training_temperatures(
        Run(verbose_session, str(tmp_path)), (REGION,), years=range(2021, 2022)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)t2m", physical_plan(series))
    assert (
        "GreaterThanOrEqual(valid_time,2020-10-01" in pushed_filters
        and "LessThan(valid_time,2021-02-01" in pushed_filters
    )
    first_row = (
        with_row_lags(series, ZONE_KEYS).filter("year(ts) = 2021").orderBy("ts").first()
    )
    assert series.count() == 21 and first_row[3:] == pytest.approx(range(21, 13, -1))


def test_cluster_session_requires_checkpoint_dir():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))


def test_daily_means_aggregate_only_years_in_requested_period(
    spark, data_dir, monkeypatch
):
    grids = []
    original_zonal_mean = weather.weather.zonal_mean
    monkeypatch.setattr(
        weather.weather,
        "zonal_mean",
        lambda grid, cells: grids.append(grid) or original_zonal_mean(grid, cells),
    )
    daily_df = weather.daily_commune_temperature(
        spark, data_dir, "2021-01-01 00:00:00", "2021-12-31 23:00:00"
    )
    job_sql = sql.build_job_sql("daily_commune_temperature")
    expected = run_sql(
        data_dir, f"FROM ({job_sql}) WHERE year(day) = 2021 AND hours > 0"
    )
    assert len(expected) > 0 and rows(grids[0].selectExpr("max(year(ts))")) == [(2021,)]
    assert_same_rows(daily_df.filter("hours > 0"), expected)


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the DataFrames passed to Table.replace, keyed by table name."""
    dfs_by_table, original_replace = {}, Table.replace

    def capture_replace(table: Table, df: DataFrame, label: str = "") -> None:
        dfs_by_table[table.path.rsplit("/")[-1]] = df
        original_replace(table, df, label)

    monkeypatch.setattr(Table, "replace", capture_replace)
    return dfs_by_table


def test_stored_and_staged_tables_are_compressed_with_zstd(spark, data_dir):
    job_run = Run(spark, data_dir)
    daily_df = spark.range(9).selectExpr(
        "'commune' AS level", "'a' AS zone", "id AS day"
    )
    for table in (
        job_run.save("days", daily_df),
        job_run.stage(daily_df),
        job_run.stage_by_zone(daily_df),
    ):
        assert rows(table) == rows(daily_df) and all(
            file.endswith(".zstd.parquet") for file in table.inputFiles()
        )
