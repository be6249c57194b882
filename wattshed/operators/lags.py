"""Temperature lag features for hourly series.

A series has at most one row per hour, so each window partition is bounded at 8784 rows per year,
regardless of the number of cells, meters or zones. No series can become a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattshed.domain import LAG_DEPTH, sql_list


def _time_window_sql(keys: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {sql_list(keys)} ORDER BY ts {frame})"


def _row_lag_exprs(keys: Sequence[str], depth: int) -> list[str]:
    lag_exprs = [
        f"lag(temp_c, {lag}) {_time_window_sql(keys)} AS temp_lag{lag}"
        for lag in range(1, depth + 1)
    ]
    return ["temp_c AS temp_lag0", *lag_exprs]


def _passthrough_columns(series: DataFrame) -> list[str]:
    return [column for column in series.columns if column != "temp_c"]


def has_all_lags(depth: int = LAG_DEPTH) -> str:
    """Return a SQL predicate that checks that lags 1 to `depth` are all non-null."""
    return " AND ".join(f"temp_lag{lag} IS NOT NULL" for lag in range(1, depth + 1))


def with_row_lags(
    series: DataFrame, keys: Sequence[str], depth: int = LAG_DEPTH
) -> DataFrame:
    """Rename `temp_c` to `temp_lag0` and add lags from the previous `depth` rows, ignoring time gaps."""
    return series.selectExpr(
        *_passthrough_columns(series), *_row_lag_exprs(keys, depth)
    )


def with_lookback(
    days: DataFrame, keys: Sequence[str], depth: int = LAG_DEPTH
) -> DataFrame:
    """Replace each day's `curve` with `series`: the `depth` preceding values, then the values for the day's `hours`.

    The array holds every row lag for the day, so the window sorts daily rather than hourly rows. A non-empty day has
    at least one value, so looking back `depth` days is always enough. Days with no hours are skipped in the lookback.
    """
    day_values = "IF(bit_count(hours) = 24, curve, filter(curve, (temp_c, hour) -> getbit(hours, hour) = 1))"
    window = _time_window_sql([*keys, "hours = 0"])
    null_padding = f"array_repeat(double(NULL), {depth})"
    previous_curves = sql_list(
        f"lag(curve, {lag}, {null_padding}) {window}" for lag in range(depth, 0, -1)
    )
    series = expr(f"concat(slice(concat({previous_curves}), -{depth}, {depth}), curve)")
    return (
        days.withColumn("curve", expr(day_values))
        .withColumn("series", series)
        .drop("curve")
    )


def lags_at_hour(depth: int = LAG_DEPTH) -> list[str]:
    """Return SQL for the row lags at `hour` in `with_lookback` output. All are null if `hour` is not in `hours`."""
    index = f"IF(getbit(hours, hour) = 1, {depth} + bit_count(hours & (shiftleft(1, hour) - 1)), NULL)"
    return [f"series[{index} - {lag}] AS temp_lag{lag}" for lag in range(depth + 1)]


def with_clock_lags(
    series: DataFrame, keys: Sequence[str], depth: int = LAG_DEPTH
) -> DataFrame:
    """Add lags, keeping only rows with a temperature for the current hour and each of the previous `depth` hours."""
    is_contiguous = f"lag(ts, {depth}) {_time_window_sql(keys)} = ts - INTERVAL {depth} HOURS AS unbroken"
    non_null = series.filter("temp_c IS NOT NULL")
    lagged = non_null.selectExpr(
        *_passthrough_columns(series), *_row_lag_exprs(keys, depth), is_contiguous
    )
    return lagged.filter("unbroken").drop("unbroken")


def with_circular_lags(
    series: DataFrame, keys: Sequence[str], depth: int = LAG_DEPTH
) -> DataFrame:
    """Add row lags that wrap around to the end of each series, so that its first hours remain usable."""
    passthrough_cols = _passthrough_columns(series)
    numbered = series.selectExpr(
        *passthrough_cols,
        *_row_lag_exprs(keys, depth),
        f"row_number() {_time_window_sql(keys)} - 1 AS position",
        f"lead(ts, {depth}) {_time_window_sql(keys)} IS NULL AS is_among_last",
    )
    # collect_list drops nulls, so wrap each temperature in a struct to preserve its position.
    full_window = _time_window_sql(
        keys, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    tail = f"collect_list(IF(is_among_last, struct(temp_lag0), NULL)) {full_window} AS tail"
    circular_lags = [
        f"IF(position < {lag}, tail[pmod(position - {lag}, size(tail))].temp_lag0, temp_lag{lag}) AS temp_lag{lag}"
        for lag in range(1, depth + 1)
    ]
    return numbered.selectExpr("*", tail).selectExpr(
        *passthrough_cols, "temp_lag0", *circular_lags
    )
