"""Tests for the shuffle behavior of the monthly temperature refresh."""

from pyspark.sql.functions import expr

from tests.support import get_shuffle_columns
from wattshed.plans.temperature_store import refresh_zone_temperatures
from wattshed.sources.tables import Table


def test_monthly_refresh_does_not_shuffle_hourly_rows(
    spark, data_dir, tmp_path, monkeypatch
):
    grid = spark.read.parquet(f"{data_dir}/weather_grid.parquet")
    grid.filter(expr("trunc(date(valid_time), 'month') = '2024-01-01'")).write.parquet(
        f"{tmp_path}/archive/2024-01"
    )
    upserted_dfs, original_upsert = [], Table.upsert
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, df: upserted_dfs.append(df) or original_upsert(table, df),
    )
    assert (
        refresh_zone_temperatures(
            spark, data_dir, f"{tmp_path}/store", f"{tmp_path}/archive"
        ).count()
        > 0
    )
    shuffles = get_shuffle_columns(upserted_dfs[0])
    assert shuffles and not any("ts" in columns for columns in shuffles)
