"""Hourly series stored as one row per `day` with a 24-value `curve` array, which is far cheaper to shuffle and sort."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wattshed.domain import sql_list
from wattshed.functions.calendar import add_hours

_HOURS = range(24)

# Array column in which `pack_daily_arrays` stores the `ts` of each hour.
TIMESTAMPS_COLUMN = "times"


def with_day_and_hour(hourly_df: DataFrame) -> DataFrame:
    """Add `day` and `hour` columns derived from `ts`, as required by `aggregate_to_curve`."""
    return hourly_df.selectExpr("*", "date(ts) AS day", "hour(ts) AS hour")


def with_start_and_hour(hourly_df: DataFrame) -> DataFrame:
    """Like `with_day_and_hour`, but `day` is the timestamp the hours are offset from, which preserves minutes."""
    return hourly_df.withColumns(
        {"day": add_hours("ts", "-hour(ts)"), "hour": expr("coalesce(hour(ts), 0)")}
    )


def explode_curve_to_hours(daily_df: DataFrame, value_col: str) -> DataFrame:
    """Explode `curve` into a row of `ts` and `value_col` for each hour set in the `hours` bitmask, keeping nulls."""
    hourly_df = daily_df.selectExpr(
        "*", f"posexplode(curve) AS (hour, {value_col})"
    ).filter("getbit(hours, hour) = 1")
    return hourly_df.withColumn("ts", add_hours("day", "hour")).drop(
        "day", "curve", "hours", "hour"
    )


def aggregate_to_curve(agg_expr: str) -> Column:
    """Build `curve` by applying a SQL aggregate to each hour's rows. Hours with no rows are null."""
    return expr(
        f"array({sql_list(f'{agg_expr} FILTER (WHERE hour = {hour})' for hour in _HOURS)}) AS curve"
    )


def sum_curves() -> Column:
    """Sum a group's curves element-wise into `curve`. An hour is null if it is null in every curve."""
    return expr(f"array({sql_list(f'sum(curve[{hour}])' for hour in _HOURS)}) AS curve")


def explode_curve_values(daily_df: DataFrame, value_col: str) -> DataFrame:
    """Explode the non-null values of `curve`, using the day as `ts`. Sufficient for monthly and yearly aggregates."""
    return (
        daily_df.selectExpr("*", "day AS ts", f"explode(curve) AS {value_col}")
        .drop("day", "curve")
        .dropna(subset=value_col)
    )


def pack_daily_arrays(hourly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack consecutive rows with the same key and day into one row of arrays.

    Each output row has the first `ts`, all timestamps in `TIMESTAMPS_COLUMN`, and an array per value column.
    This needs no shuffle and is lossless for any input order. Sorted input produces the fewest rows.
    """
    value_cols = [column for column in hourly_df.columns if column not in (*keys, "ts")]
    array_exprs = [
        f"array(ts) AS {TIMESTAMPS_COLUMN}",
        *(f"array({column}) AS {column}" for column in value_cols),
    ]
    schema = hourly_df.selectExpr(*keys, "ts", *array_exprs).schema

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_arrays = [
                *(batch[key] for key in keys),
                pc.floor_temporal(batch["ts"], unit="day"),
            ]
            change_masks = [
                pc.not_equal(array[1:], array[:-1]).fill_null(True)
                for array in key_arrays
            ]
            run_starts = np.flatnonzero(np.r_[True, np.any(change_masks, axis=0)])
            offsets = pa.array(np.r_[run_starts, len(batch)], pa.int32())
            first_values = [batch[column].take(run_starts) for column in (*keys, "ts")]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, batch[column])
                for column in ("ts", *value_cols)
            ]
            yield pa.record_batch([*first_values, *list_arrays], schema.names)

    return hourly_df.mapInArrow(pack_batches, schema.toNullable())
