"""Tests for shuffles in the meter reading ingestion plan."""

from tests.support import get_shuffle_columns
from wattshed.sources.tables import Table
from wattshed.streaming.intake import stream_demand_intake


def test_readings_are_shuffled_once(spark, data_dir, monkeypatch):
    shuffles, original_append = [], Table.append

    def spy_append(table, df, label):
        if table.path.endswith("/meter_readings"):
            shuffles.extend(
                columns
                for columns in get_shuffle_columns(df)
                if "demanda_mwh" in columns
            )
        original_append(table, df, label)

    monkeypatch.setattr(Table, "append", spy_append)
    stream_demand_intake(spark, data_dir)
    assert len(shuffles) == 1
