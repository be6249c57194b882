"""Calendar features for the load-shape models, and resampling of hourly series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from wattshed.functions.calendar import (
    cyclic_features,
    days_through,
    truncate_to_month,
    months_through,
)
from wattshed.session import checkpoint


def with_day_flags(hourly_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_working_day`, `is_holiday` and `is_weekend` to rows that have `ts` and `region_code`.

    A holiday with a null region code is national. Holidays are aggregated to one row per date before the join,
    so a date that is listed twice does not duplicate rows.
    """
    holidays_by_date = holidays.groupBy("fecha").agg(
        expr("bool_or(region_code IS NULL) AS national"),
        expr("collect_set(region_code) AS observed_in"),
    )
    is_holiday = "coalesce(national OR array_contains(observed_in, region_code), false)"
    is_weekend = "weekday(ts) >= 5"
    flags = {
        "is_working_day": f"NOT ({is_holiday} OR {is_weekend})",
        "is_holiday": is_holiday,
        "is_weekend": is_weekend,
    }
    joined = hourly_df.join(holidays_by_date, expr("CAST(ts AS date) = fecha"), "left")
    return joined.selectExpr(
        *hourly_df.columns,
        *(f"CAST({flag} AS int) AS {name}" for name, flag in flags.items()),
    )


def with_calendar(hourly_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add all nine calendar features. Also supports streaming DataFrames."""
    return with_day_flags(hourly_df, holidays).withColumns(cyclic_features("ts"))


def slice_series(
    series: DataFrame,
    start: str,
    end: str,
    key: str | None = None,
    key_values: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows from `start` to `end` inclusive and, if `key_values` is given, to those whose `key` is in it."""
    in_range = series.filter(
        col("ts").between(*(lit(bound).cast("timestamp_ntz") for bound in (start, end)))
    )
    return (
        in_range if key_values is None else in_range.filter(col(key).isin(*key_values))
    )


def resample(
    series: DataFrame,
    keys: Sequence[str],
    grain: Literal["day", "month"],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each series by `period_start`, filling gaps between its first and last period with nulls."""
    period, periods_through = {
        "day": (expr("CAST(ts AS date)"), days_through),
        "month": (truncate_to_month("ts"), months_through),
    }[grain]
    observed = checkpoint(
        series.groupBy(*keys, period.alias("period_start")).agg(*aggregates)
    )
    bounds = observed.groupBy(*keys).agg(
        expr("min(period_start) AS first"), expr("max(period_start) AS last")
    )
    date_spine = bounds.select(
        *keys, explode(periods_through("first", "last")).alias("period_start")
    )
    return date_spine.join(observed, [*keys, "period_start"], "left")
