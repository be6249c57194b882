"""Tests for zone temperatures, temperature repair and lag features on a synthetic country."""

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from tests.support import (
    assert_same_rows,
    make_box_ring,
    hour,
    link_sources,
    read_report,
    rows,
    run_sql,
    list_versions,
    write_source,
)
from wattshed import sql
from wattshed.domain import BOTH_LEVELS, ZONE_KEYS
from wattshed.functions.calendar import add_hours, truncate_to_month
from wattshed.operators import embedding, lags
from wattshed.operators.weather import (
    CELL_KEY,
    cell_inventory,
    celsius_grid,
    count_hours,
    apply_substitute_cells,
    zonal_mean,
)
from wattshed.plans import weather
from wattshed.plans.run import Run
from wattshed.session import checkpoint

SERIES_SCHEMA = "zone string, ts timestamp_ntz, temp_c double"
HOURS = [hour(n, start) for start in ("2024-01-01", "2024-03-01") for n in range(12)]


def speck(lon: float) -> list:
    return [[make_box_ring(lon - 0.01, -33.01, lon + 0.01, -32.99)]]


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    """Write sources with four grid cells, west to east: sea (NaN), two missing rows, two nulls, all null in March."""
    folder = tmp_path_factory.mktemp("country")
    cells = {
        -70.0: {ts: math.nan for ts in HOURS[:-1]},
        -69.9: {ts: 280.0 + n for n, ts in enumerate(HOURS) if n not in (3, 4)},
        -69.8: {ts: None if n in (4, 5) else 290.0 + n for n, ts in enumerate(HOURS)},
        -69.7: {ts: 300.0 if ts.month == 1 else None for ts in HOURS},
    }
    write_source(
        folder,
        "weather_grid",
        [(ts, -33.0, lon, v) for lon in cells for ts, v in cells[lon].items()],
    )
    communes = {
        "ISLA": speck(-70),
        "VALLE": speck(-69.9),
        "ANCHO": speck(-69.8),
        "ALTO": speck(-69.7),
        "NADA": [],
    }
    write_source(
        folder,
        "commune_layer",
        [(n, name, "NORTE", geom) for n, (name, geom) in enumerate(communes.items())],
    )
    urban_areas = [
        (1, "ALTO", "NORTE", speck(-75)),
        (2, "ALTO", "NORTE", speck(-69.7)),
        (3, "ANCHO", "NORTE", [[make_box_ring(-69.92, -33.01, -69.79, -32.99)]]),
        (4, "ANCHO", "NORTE", speck(-69.8)),
        (5, "VALLE", "NORTE", []),
        (6, None, "NORTE", speck(-70)),
    ]
    write_source(folder, "urban_layer", urban_areas)
    write_source(
        folder,
        "region_layer",
        [(1, "NORTE", "N", True, speck(-69.9)), (2, "VACÍA", None, False, [])],
    )
    return str(folder)


@pytest.mark.parametrize(
    "name", ["region_temperature", "repair_commune_temperature", "temperature_lags"]
)
def test_jobs_match_reference_sql_on_incomplete_grid(spark, country, name):
    assert_same_rows(
        getattr(weather, name)(spark, country),
        run_sql(country, sql.build_job_sql(name)),
    )


def test_method_is_selected_per_month_and_gaps_are_reported(spark, country, tmp_path):
    series_df = weather.commune_urban_temperature(spark, country, str(tmp_path))
    actual = {(commune, ts): values for commune, ts, *values in rows(series_df)}
    assert actual["ANCHO", HOURS[0]] == [pytest.approx(285 - 273.15), "mask"]
    assert actual["ANCHO", HOURS[4]] == [None, "mask"]
    assert [actual["ALTO", ts][1] for ts in (HOURS[0], HOURS[12])] == [
        "mask",
        "nearest",
    ]
    assert read_report(tmp_path, "absent_weather_months").month.tolist() == [
        "2024-02-01"
    ]
    assert read_report(tmp_path, "communes_without_weather").zone.tolist() == ["NADA"]


def test_repair_rewrites_only_affected_communes_and_is_idempotent(
    spark, frame, country, tmp_path
):
    run = Run(spark, country, str(tmp_path))
    stored_temps = {
        "ISLA": [1.0, None],
        "VALLE": [283.15, 5.0],
        "ALTO": [3.0, 4.0],
        "NADA": [None, 2.0],
    }
    table = run.table("temperature", key=["commune"])
    records = [
        (name, ts, value, False)
        for name, values in stored_temps.items()
        for ts, value in zip(HOURS, values)
    ]
    table.replace(
        frame(
            records, "commune string, ts timestamp_ntz, temp_c double, repaired boolean"
        )
    )

    first_result = rows(weather.repair_stored_temperatures(run, table))
    assert [row[2] for row in first_result] == pytest.approx(
        [3, 4, 6.85, 7.85, None, 2, 10, 5]
    )
    rewritten_df = (
        spark.read.parquet(str(list_versions(tmp_path, "temperature")[-1]))
        .select("commune")
        .distinct()
    )
    assert rows(rewritten_df) == [("ISLA",), ("VALLE",)]
    assert rows(weather.repair_stored_temperatures(run, table)) == first_result


@pytest.mark.parametrize("kelvin", [280.0, math.nan])
def test_lags_handle_empty_urban_layer_with_complete_or_all_nan_grid(
    spark, country, tmp_path, kelvin
):
    input_dir = link_sources(country, tmp_path, "urban_layer", "weather_grid")
    write_source(tmp_path, "urban_layer", [])
    write_source(tmp_path, "weather_grid", [(ts, -33.0, -70.0, kelvin) for ts in HOURS])
    assert_same_rows(
        weather.temperature_lags(spark, input_dir),
        run_sql(input_dir, sql.build_job_sql("temperature_lags")),
    )


def test_daily_means_filter_by_period_and_commune(spark, country):
    days = rows(
        weather.daily_commune_temperature(
            spark, country, "2024-01-01 10:00", "2024-03-01 00:00", ["VALLE"]
        )
    )
    assert len(days) == 61
    assert [days[0][2:], days[1][2:], days[-1][2]] == [
        (2, pytest.approx(290.5 - 273.15)),
        (0, None),
        1,
    ]


def test_row_based_time_based_and_circular_lags(frame):
    values = {0: 1.0, 1: 2.0, 5: None, 6: 4.0}
    series_df = frame(
        [*(("a", hour(n), v) for n, v in values.items()), ("b", hour(0), 9.0)],
        SERIES_SCHEMA,
    )

    def collect_lags(lag_fn, depth):
        return [row[2:] for row in rows(lag_fn(series_df, ["zone"], depth))]

    assert collect_lags(lags.with_row_lags, 1) == [
        (1, None),
        (2, 1),
        (None, 2),
        (4, None),
        (9, None),
    ]
    assert collect_lags(lags.with_clock_lags, 1) == [(2, 1)]
    assert collect_lags(lags.with_circular_lags, 2) == [
        (1, 4, None),
        (2, 1, 4),
        (None, 2, 1),
        (4, None, 2),
        (9, 9, 9),
    ]
    assert collect_lags(lags.with_circular_lags, 5)[0] == (1, 4, None, 2, 1, 4)


def assert_hour_counts_match_reference(grid_df, zone_cells_df) -> None:
    grouped = lags.with_row_lags(zonal_mean(grid_df, zone_cells_df), ZONE_KEYS).groupBy(
        *ZONE_KEYS, truncate_to_month("ts")
    )
    expected_df = grouped.agg(
        count("*"), expr(f"count_if(temp_lag0 IS NOT NULL AND {lags.has_all_lags()})")
    )
    assert rows(count_hours(zone_cells_df, cell_inventory(grid_df))) == rows(
        expected_df
    )


@pytest.mark.parametrize("folder", ["country", "data_dir"])
def test_hour_counts_match_explicitly_lagged_series(spark, request, folder):
    run = Run(spark, request.getfixturevalue(folder))
    assert_hour_counts_match_reference(
        weather._read_grid(run), weather._build_zone_cells(run, BOTH_LEVELS)
    )


def test_hour_counts_match_reference_for_complete_months(spark):
    """Use three cells over three full months. The second has a null in January's last hour; the third lacks a row."""
    steps_df = (
        spark.range(3 * 91 * 24)
        .selectExpr("id % 3 AS cell", "id div 3 AS step")
        .where("cell < 2 OR step != 900")
    )
    coords = ["0D AS latitude", "double(cell) AS longitude"]
    t2m = "IF(cell = 1 AND step = 743, NULL, 280D) AS t2m"
    hourly_df = steps_df.withColumn(
        "valid_time", add_hours("DATE '2024-01-01'", "int(step)")
    )
    grid_df = checkpoint(celsius_grid(hourly_df.selectExpr(*coords, "valid_time", t2m)))
    zones_df = spark.range(9).selectExpr(
        "'commune' AS level",
        "string(id) AS zone",
        "id % 3 AS cell",
        "id div 3 AS other",
    )
    zone_cells_df = zones_df.selectExpr(
        *ZONE_KEYS, *coords, "'mask' AS method", "cell AS footprint"
    )
    zone_cells_df = zone_cells_df.join(
        grid_df.select(*CELL_KEY, "month").distinct(), list(CELL_KEY)
    )
    substitutes_df = zones_df.where("other != cell").selectExpr(
        *ZONE_KEYS, "0D AS latitude", "double(other) AS longitude"
    )
    assert_hour_counts_match_reference(
        grid_df, checkpoint(apply_substitute_cells(zone_cells_df, substitutes_df))
    )


def false_neighbour_fraction(x: np.ndarray, dimension: int) -> float | None:
    points = np.array([x[i : i + dimension] for i in range(len(x) - dimension)])
    is_false_neighbour = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        distances[(np.abs(np.arange(len(points)) - i) <= 10) | (distances <= 1e-6)] = (
            np.inf
        )
        if np.isfinite(distances[j := distances.round(9).argmin()]):
            is_false_neighbour.append(
                abs(x[i + dimension] - x[j + dimension]) > 10 * distances[j]
            )
    return np.mean(is_false_neighbour) if is_false_neighbour else None


def test_false_neighbour_fractions_match_brute_force(frame):
    rng = np.random.default_rng(3)
    series = {
        "smooth": np.round(64 * np.sin(np.arange(1300) / 4) + rng.normal(0, 2, 1300))
        / 8,
        "noise": rng.normal(15, 5, 700),
        "flat": np.full(300, 4.0),
        "barely": np.arange(6.0),
        "short": np.arange(5.0),
    }
    records = [
        (name, hour(2 * n), value)
        for name, x in series.items()
        for n, value in enumerate(x)
    ]
    actual_df = embedding.false_neighbour_shares(
        frame([*records, ("noise", hour(1), None)], SERIES_SCHEMA),
        "zone",
        max_dimension=6,
        block_points=100,
    )
    assert rows(actual_df) == [
        (
            name,
            d,
            len(series[name]) - d,
            pytest.approx(false_neighbour_fraction(series[name], d)),
        )
        for name in ("barely", "flat", "noise", "smooth")
        for d in range(1, 7)
    ]


def test_multiple_projections_give_same_fractions_with_fewer_visits(frame):
    rng = np.random.default_rng(4)
    steps = np.arange(2500)
    synthetic_temps = (
        6 * np.sin(steps * np.pi / 12) + rng.normal(0, 0.2, len(steps)).cumsum()
    )
    series_df = frame(
        [("zone", hour(n), value) for n, value in enumerate(synthetic_temps)],
        SERIES_SCHEMA,
    )
    one_axis_metrics = Observation()
    four_axis_metrics = Observation()
    one_axis_df = embedding.false_neighbour_shares(
        series_df, "zone", block_points=40, axes=["warmth"], effort=one_axis_metrics
    )
    assert rows(
        embedding.false_neighbour_shares(
            series_df, "zone", block_points=40, effort=four_axis_metrics
        )
    ) == rows(one_axis_df)
    print(one_axis_metrics.get, four_axis_metrics.get)
    assert (
        four_axis_metrics.get["longest_vector_visits"]
        < 0.6 * one_axis_metrics.get["longest_vector_visits"]
    )


def test_lag_depth_selection_matches_brute_force_on_sample_data(spark, data_dir):
    temperatures = (
        run_sql(data_dir, sql.build_job_sql("region_temperature"))
        .to_pandas()
        .dropna()
        .sort_values("ts")
    )
    summary = (
        weather.select_lag_depth(spark, data_dir)
        .toPandas()
        .set_index("dimension")
        .sort_index()
    )
    exact = [
        false_neighbour_fraction(series.to_numpy(), 4)
        for _, series in temperatures.groupby("region").temp_c
    ]
    assert summary.loc[4].tolist()[:4] == pytest.approx(
        [len(exact), min(exact), np.mean(exact), max(exact)], abs=1e-3
    )
    assert (
        summary.index[summary.chosen].tolist()
        == summary.index[summary.mean_fraction <= 0.01].tolist()[:1]
    )
