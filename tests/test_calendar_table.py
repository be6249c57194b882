"""Tests that calendar features are computed per zone group and written in long runs of equal timestamps."""

from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_box_ring,
    hour,
    run_sql,
    list_versions,
    write_source,
)
from wattshed import sql
from wattshed.operators import joins
from wattshed.plans import weather
from wattshed.sources.schemas import SCHEMAS

HOURS = [hour(n, "2024-01-30") for n in range(100)]


@pytest.fixture
def sources(tmp_path) -> str:
    """Write four regions of seven communes each. One has no code and another appears only in the commune layer."""

    def write_records(name: str, records: list[dict]) -> None:
        write_source(
            tmp_path,
            name,
            [tuple(map(record.get, SCHEMAS[name])) for record in records],
        )

    geometry = {"geometry": [[make_box_ring(0, 0, 1, 1)]]}
    codes = {"North": "N", "South": "S", "Isles": None}
    write_records(
        "region_layer",
        [
            {"region": name, "region_code": code, **geometry}
            for name, code in codes.items()
        ],
    )
    communes = [
        (region, f"{region} {letter}")
        for region in (*codes, "Unlisted")
        for letter in "ABCDEFG"
    ]
    write_records(
        "commune_layer",
        [{"region": region, "comuna": name, **geometry} for region, name in communes],
    )
    write_records(
        "weather_grid",
        [
            {"valid_time": ts, "latitude": 0.0, "longitude": lon}
            for ts in HOURS
            for lon in (0.0, 0.1)
        ],
    )
    holidays = [
        (date(2024, 1, 31), None),
        (date(2024, 2, 1), "N"),
        (date(2024, 2, 1), "N"),
        (date(2024, 2, 3), "S"),
    ]
    write_records(
        "public_holidays",
        [{"fecha": day, "region_code": code} for day, code in holidays],
    )
    return str(tmp_path)


def test_zones_sharing_a_calendar_are_written_contiguously(spark, sources, tmp_path):
    weather.calendar_features(spark, sources, str(tmp_path / "out"))
    files = list(
        list_versions(tmp_path / "out", "calendar_features")[-1].glob("*.parquet")
    )
    timestamps = pd.concat(pd.read_parquet(file).ts for file in files)
    assert len(timestamps) == 31 * len(HOURS) and (
        timestamps != timestamps.shift()
    ).sum() <= 3 * len(HOURS)
    row_group = pq.read_metadata(
        max(files, key=lambda file: file.stat().st_size)
    ).row_group(0)
    columns_with_stats = {
        row_group.column(n).path_in_schema
        for n in range(row_group.num_columns)
        if row_group.column(n).is_stats_set
    }
    assert columns_with_stats == {"level", "zone", "ts"}


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_one_row_per_zone_and_hour_regardless_of_grouping(
    spark, sources, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(weather, "ZONES_PER_CALENDAR", 3)
    assert_same_rows(
        weather.calendar_features(spark, sources),
        run_sql(sources, sql.build_job_sql("calendar_features")),
    )
