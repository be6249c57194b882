"""Data quality checks: rule violations, completeness of hourly series, coverage and outliers.

Timestamps are whole hours, so the hours present in a series on one day fit in a 24-bit
`hour_mask`. Merging masks with a bitwise OR gives an exact distinct hour count while shuffling one
row per day instead of one per reading.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    lit,
    try_divide,
    when,
    year,
)

from wattshed.domain import sql_list
from wattshed.functions.calendar import add_hours, hours_in_year
from wattshed.functions.numbers import percent_of
from wattshed.functions.text import normalize_key

MatchMode = Literal["exact", "folded", "substring"]

_FULL_DAY_MASK = 2**24 - 1

# A balance value is an outlier if it reaches both this multiple of its series' median and the absolute floor.
OUTLIER_RATIO = 20.0
OUTLIER_FLOOR_GWH = 1000.0


class DataQualityError(ValueError):
    """Raised when data violates an enforced quality rule."""


def require_empty(violations: DataFrame, rule: str) -> None:
    """Raise `DataQualityError` with a few sample rows if `violations` is not empty."""
    if examples := violations.take(3):
        raise DataQualityError(f"{rule}, unlike {[row.asDict() for row in examples]}")


def is_invalid_share_sum(shares_sum: str) -> Column:
    """Check whether a sum of shares is neither 1 nor 0 (the expected sum when there is no energy)."""
    return F.expr(f"{shares_sum} != 0 AND abs({shares_sum} - 1) > 1e-9")


def count_violations(
    rows: DataFrame,
    rules: Mapping[str, Column],
    key: Sequence[str] = (),
    hour: str | None = None,
) -> DataFrame:
    """Compute `rule, row_count, violations, passed` in one scan. `rules` maps each name to its violation condition.

    If `key`, an `hour` column or both are given, a `repeated_key` rule counts duplicates on those columns.
    """
    counts = [
        F.expr("count(*) AS row_count"),
        *(count_if(condition).alias(name) for name, condition in rules.items()),
    ]
    total_exprs = {name: f"sum({name})" for name in ("row_count", *rules)}
    if hour:
        groups = summarise_days(rows, key, hour, *counts)
        total_exprs["repeated_key"] = "sum(row_count - bit_count(hour_mask))"
    else:
        groups = rows.groupBy(*key).agg(*counts)
        if key:
            total_exprs["repeated_key"] = "sum(row_count - 1)"
    totals = groups.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in total_exprs.items())
    )
    unpivoted = totals.unpivot("row_count", None, "rule", "violations")
    return unpivoted.selectExpr(
        "rule", "row_count", "violations", "violations = 0 AS passed"
    )


def summarise_days(
    rows: DataFrame, keys: Sequence[str], time_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the `hour_mask`, first and last timestamp, and any `extra_aggs` per key and `day`."""
    return rows.groupBy(*keys, F.expr(f"CAST({time_col} AS date) AS day")).agg(
        F.expr(f"bit_or(shiftleft(1, hour({time_col}))) AS hour_mask"),
        F.expr(f"min({time_col}) AS first_ts"),
        F.expr(f"max({time_col}) AS last_ts"),
        *extra_aggs,
    )


def summarise_years(
    days: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], member_expr: str
) -> DataFrame:
    """Compute distinct `hours`, distinct non-null `members`, time range and `sum_cols` totals per key and `year`."""
    group_cols = [*keys, "year"]
    time_bounds = (
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
    )
    by_day_and_by_member = (
        days.withColumns({"year": year("day"), "member": F.expr(member_expr)})
        .groupingSets(
            [[*group_cols, "day"], [*group_cols, "member"]],
            *group_cols,
            "day",
            "member",
        )
        .agg(
            F.expr("bit_or(hour_mask) AS hour_mask"),
            *time_bounds,
            *(F.expr(f"sum({c}) AS {c}") for c in sum_cols),
        )
    )
    return by_day_and_by_member.groupBy(*group_cols).agg(
        F.expr("sum(bit_count(hour_mask)) FILTER (WHERE day IS NOT NULL) AS hours"),
        F.expr("count(member) AS members"),
        *time_bounds,
        *(
            F.expr(f"sum({column}) FILTER (WHERE day IS NOT NULL) AS {column}")
            for column in sum_cols
        ),
    )


def with_year_status(years: DataFrame, flawed: str = "false") -> DataFrame:
    """Add `absent_hours` and `status`.

    A year is `Partial` if it starts late or ends early. Otherwise it is `Incomplete` if any hour is missing
    or the `flawed` SQL condition is true, and `Complete` if not.
    """
    status = f"""CASE
        WHEN first_ts > make_timestamp_ntz(year, 1, 1, 0, 0, 0)
          OR last_ts < make_timestamp_ntz(year, 12, 31, 23, 0, 0) THEN 'Partial'
        WHEN absent_hours > 0 OR {flawed} THEN 'Incomplete'
        ELSE 'Complete' END"""
    return years.withColumn(
        "absent_hours", hours_in_year("year") - col("hours")
    ).withColumn("status", F.expr(status))


def hours_present() -> Column:
    """Return an array of the hours of the day (0 to 23) that are set in `hour_mask`."""
    return F.expr("filter(sequence(0, 23), hour -> bit_get(hour_mask, hour) = 1)")


def find_missing_hour_ranges(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `gap_start, gap_end, hours` for each run of missing hours, within each year in which a series has data."""
    daily_masks = days.groupBy(*keys, "day").agg(
        F.expr("bit_or(hour_mask) AS hour_mask")
    )
    is_full_day = f"hour_mask = {_FULL_DAY_MASK}"
    start_hours = when(F.expr(is_full_day), F.expr("array(0)")).otherwise(
        hours_present()
    )
    intervals = daily_masks.withColumn("hour", explode(start_hours)).selectExpr(
        *keys,
        "year(day) AS year",
        "24 * (dayofyear(day) - 1) + hour AS start",
        f"IF({is_full_day}, 24, 1) AS length",
    )
    window = f"OVER (PARTITION BY {sql_list(keys)}, year ORDER BY start)"
    with_next_start = intervals.withColumns(
        {
            "next_start": coalesce(
                F.expr(f"lead(start) {window}"), hours_in_year("year")
            ),
            "is_first": F.expr(f"row_number() {window} = 1"),
        }
    )
    gaps = with_next_start.selectExpr(
        *keys,
        "year",
        "stack(2, 0, IF(is_first, start, 0), start + length, next_start) AS (opens, closes)",
    )
    return gaps.filter("closes > opens").select(
        *keys,
        add_hours("make_date(year, 1, 1)", "opens").alias("gap_start"),
        add_hours("make_date(year, 1, 1)", "closes - 1").alias("gap_end"),
        F.expr("CAST(closes - opens AS bigint) AS hours"),
    )


def find_missing_years(key_years: DataFrame, key: str) -> DataFrame:
    """Return the keys missing any year that occurs in `key_years`, with their present and absent years."""
    all_years = key_years.agg(F.expr("sort_array(collect_set(year))")).scalar()
    years_by_key = (
        key_years.dropna(subset=key)
        .groupBy(key)
        .agg(F.expr("sort_array(collect_set(year)) AS present"))
    )
    incomplete = years_by_key.withColumn(
        "absent", array_except(all_years, "present")
    ).filter("size(absent) > 0")
    return incomplete.selectExpr(
        key,
        "array_min(present) AS first_year",
        "array_max(present) AS last_year",
        "array_join(present, ', ') AS years_present",
        "array_join(absent, ', ') AS years_absent",
        "size(present) AS present_count",
        "size(absent) AS absent_count",
    )


def is_member(
    column: str, members: Sequence[str], match: MatchMode = "exact"
) -> Column:
    """Check whether `column` matches any of `members`: exactly, ignoring case and padding, or by substring in any case."""
    if match == "exact":
        return col(column).isin(*members)
    text = normalize_key(column)
    normalized_members = [member.strip().upper() for member in members]
    return (
        text.isin(normalized_members)
        if match == "folded"
        else exists(lit(normalized_members), text.contains)
    )


def find_missing_members(
    rows: DataFrame, column: str, members: Sequence[str], match: MatchMode = "exact"
) -> DataFrame:
    """Return the `name` of each requested member that matches no row."""
    missing = [
        when(count_if(is_member(column, [member], match)) == 0, member)
        for member in members
    ]
    return rows.agg(explode(array_compact(array(*missing))).alias("name"))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name, code, row_count, pct` for each value, including null. All `columns` must share a type."""
    values = rows.unpivot([], list(columns), "column_name", "code")
    counts = values.groupBy("column_name", "code").agg(F.expr("count(*) AS row_count"))
    totals = counts.groupBy("column_name").agg(F.expr("sum(row_count) AS total"))
    return (
        counts.join(totals, "column_name")
        .withColumn("pct", percent_of("row_count", "total"))
        .drop("total")
    )


def median_outliers(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ratio: float = OUTLIER_RATIO,
    floor: float = OUTLIER_FLOOR_GWH,
) -> DataFrame:
    """Return rows at or above both `floor` and `ratio` times their key's `median_<value_col>`, if that is positive."""
    medians = rows.groupBy(*keys).agg(
        F.expr(f"median({value_col}) AS median_{value_col}")
    )
    candidates = rows.filter(f"{value_col} >= {floor}").join(
        medians.filter(f"median_{value_col} > 0"), list(keys)
    )
    return candidates.withColumn(
        "ratio", try_divide(value_col, f"median_{value_col}")
    ).filter(f"ratio >= {ratio}")
