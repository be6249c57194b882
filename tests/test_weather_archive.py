"""Tests that jobs read only the monthly archive files they need, verified by corrupting the other files."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import (
    make_box_ring,
    hour,
    read_report,
    rows,
    list_versions,
    write_source,
)
from wattshed.plans import weather
from wattshed.plans.run import Run
from wattshed.plans.temperature_store import refresh_zone_temperatures


def write_weather_month(
    folder: Path, month: str, celsius: float | None, longitudes: tuple = (-70.0, -69.9)
) -> None:
    """Write two hours of a month, or an empty file if `celsius` is None. The eastern cell is 100 degrees warmer."""
    hours = [hour(n, f"{month}-01") for n in range(0 if celsius is None else 2)]
    records = [
        (ts, -33.0, lon, 273.15 + celsius + 100 * (lon > -70))
        for ts in hours
        for lon in longitudes
    ]
    write_source(folder, "weather_grid", records, f"t2m_{month}")


@contextmanager
def garbled(folder: Path, *months: str):
    """Temporarily corrupt the given months' Parquet data, preserving footers, file sizes and timestamps."""

    def write_preserving_mtime(path: Path, content: bytes) -> None:
        file_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    paths = [
        folder / "weather_grid.parquet" / f"t2m_{month}.parquet" for month in months
    ]
    originals = {path: path.read_bytes() for path in paths}
    for path, content in originals.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        write_preserving_mtime(
            path, content[-footer_size:].rjust(len(content), b"\xff")
        )
    yield
    for path, content in originals.items():
        write_preserving_mtime(path, content)


@pytest.fixture
def country(spark, tmp_path):
    geometry = [[make_box_ring(-70.01, -33.01, -69.99, -32.99)]]
    write_source(tmp_path, "region_layer", [(1, "NORTE", "N", True, geometry)])
    write_source(tmp_path, "commune_layer", [(1, "OREL", "NORTE", geometry)])
    write_source(tmp_path, "urban_layer", [])
    for celsius, month in enumerate(["2023-12", "2024-01", "2024-03"]):
        write_weather_month(tmp_path, month, celsius)
    return tmp_path


def distinct_monthly_rows(series_df, *columns: str) -> list[tuple]:
    return rows(
        series_df.selectExpr("left(string(ts), 7)", "rint(temp_c)", *columns).distinct()
    )


def test_persisted_inventory_lets_single_year_job_skip_other_years(spark, country):
    def collect_temperatures() -> list[tuple]:
        return distinct_monthly_rows(
            weather.commune_centroid_temperature(
                spark, str(country), str(country / "out"), [2024]
            )
        )

    assert collect_temperatures() == [("2024-01", 1), ("2024-03", 2)]
    write_weather_month(country, "2024-02", 5)
    write_weather_month(country, "2024-03", None)
    with garbled(country, "2023-12"):
        assert collect_temperatures() == [("2024-01", 1), ("2024-02", 5)]
    first, second = list_versions(country / "out", "weather_inventory")
    assert [
        spark.read.parquet(str(version)).count() for version in (first, second)
    ] == [6, 3]

    other_session = spark.newSession()
    other_session.conf.set(
        weather.INVENTORY_SETTING, str(country / "out" / "weather_inventory")
    )
    with garbled(country, "2023-12", "2024-01", "2024-02"):
        inventory_df = weather._load_cell_inventory(Run(other_session, str(country)))
    assert rows(inventory_df.selectExpr("month(month)", "known_values").distinct()) == [
        (1, 2),
        (2, 2),
        (12, 2),
    ]
    assert len(list_versions(country / "out", "weather_inventory")) == 2


def test_incremental_refresh_computes_only_new_or_changed_months_in_range(
    spark, country
):
    def refresh(*period: str) -> list[tuple]:
        archive_path = str(country / "weather_grid.parquet")
        return distinct_monthly_rows(
            refresh_zone_temperatures(
                spark, str(country), str(store_dir), archive_path, *period
            ),
            "run_no",
        )

    store_dir = country / "store"
    with garbled(country, "2023-12"):
        assert refresh("2024-01", "2024-04") == [("2024-01", 1, 1), ("2024-03", 2, 1)]
    assert sorted(read_report(store_dir, "absent_weather_months").month) == [
        "2024-02-01",
        "2024-04-01",
    ]

    # Remove March's rows and add February without the nearest grid cell.
    write_weather_month(country, "2024-03", None)
    write_weather_month(country, "2024-02", 7, longitudes=(-69.9,))
    with garbled(country, "2024-01"):
        assert refresh() == [("2023-12", 0, 2), ("2024-01", 1, 1), ("2024-02", 107, 2)]
    write_weather_month(country, "2024-02", 8)
    with garbled(country, "2023-12", "2024-01"):
        assert (
            refresh()
            == refresh()
            == [("2023-12", 0, 2), ("2024-01", 1, 1), ("2024-02", 8, 3)]
        )
    assert (
        len(list_versions(store_dir, "monthly_zone_temperatures"))
        == len(list_versions(store_dir, "stored_weather_months"))
        == 3
    )
