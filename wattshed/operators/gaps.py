"""Impute missing months in the ledger.

Each window partition covers at most one commune's months and sectors (60 rows per year), and all windows share a
single shuffle by commune.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, year

from wattshed.domain import sector_columns, sql_list
from wattshed.functions.calendar import months_through
from wattshed.operators.joins import top_n_per_key
from wattshed.operators.sectors import sum_sectors, unpivot_sectors

_SERIES_WINDOW = "OVER (PARTITION BY commune, sector)"
_YEAR_WINDOW = "OVER (PARTITION BY commune, sector, year)"
_CALENDAR_MONTH_WINDOW = "OVER (PARTITION BY commune, sector, month(month))"


def seasonal_weights(ledger: DataFrame) -> DataFrame:
    """Return `region, month, sector, mwh, weight`, with each month's share of the annual total (1/12 if that is 0)."""
    monthly = unpivot_sectors(
        sum_sectors(ledger, ["region", "month"], "mwh"), ["region", "month"], "mwh"
    )
    annual_total = "sum(mwh) OVER (PARTITION BY region, sector, year(month))"
    return monthly.withColumn(
        "weight", expr(f"coalesce(try_divide(mwh, {annual_total}), 1 / 12)")
    )


def densify_months(ledger: DataFrame) -> DataFrame:
    """Return a row per commune, sector and month from the commune's first to last month, with null `mwh` in gaps.

    `ledger` has one wide row per commune and month. Each commune is assigned the region of its first month.
    """
    commune_window = "OVER (PARTITION BY commune ORDER BY month)"
    month_ranges = ledger.selectExpr(
        "commune",
        f"first(region) {commune_window} AS region",
        "month AS observed",
        f"coalesce(add_months(lead(month) {commune_window}, -1), month) AS until",
        *sector_columns("mwh"),
    )
    dense_df = month_ranges.withColumn(
        "month", explode(months_through("observed", "until"))
    )
    return unpivot_sectors(
        dense_df, ["commune", "region", "month", "observed"], "mwh"
    ).selectExpr(
        "commune", "region", "month", "sector", "IF(month = observed, mwh, NULL) AS mwh"
    )


def _with_donor_year(dense_df: DataFrame) -> DataFrame:
    """Add `donor_mwh`, the value for the same calendar month in the series' earliest complete year."""
    donor_year = f"min(IF(known_months = 12, year, NULL)) {_SERIES_WINDOW}"
    donor_mwh = f"max(IF(year = donor_year, mwh, NULL)) {_CALENDAR_MONTH_WINDOW}"
    return (
        dense_df.withColumn("year", year("month"))
        .withColumn("known_months", expr(f"count(mwh) {_YEAR_WINDOW}"))
        .withColumn("donor_year", expr(donor_year))
        .withColumn("donor_mwh", expr(donor_mwh))
    )


def fill_from_pattern(dense_df: DataFrame) -> DataFrame:
    """Impute gaps from a seasonal pattern, scaled to the year's observed months.

    The pattern is the series' own donor year, falling back to the regional `weight`. A year with no observed
    months is copied from the donor year. `method` records the rule used, and is null where none applied.
    """
    pattern = "IF(donor_year IS NULL, weight, donor_mwh)"
    with_year_stats = _with_donor_year(dense_df).withColumns(
        {
            "known_mwh": expr(f"sum(mwh) {_YEAR_WINDOW}"),
            "known_pattern": expr(
                f"sum(IF(mwh IS NULL, NULL, {pattern})) {_YEAR_WINDOW}"
            ),
            "pattern_is_whole": expr(f"bool_and({pattern} IS NOT NULL) {_YEAR_WINDOW}"),
        }
    )
    estimate = f"""CASE
        WHEN mwh IS NOT NULL THEN struct(mwh, 'observed' AS method)
        WHEN known_months = 0 AND donor_year IS NOT NULL THEN struct(donor_mwh AS mwh, 'copied' AS method)
        WHEN pattern_is_whole AND known_pattern > 0 THEN struct(
            {pattern} * known_mwh / known_pattern AS mwh,
            IF(donor_year IS NULL, 'profile', 'scaled') AS method)
        END"""
    keys = ("commune", "month", "sector", "region")
    return with_year_stats.selectExpr(*keys, f"{estimate} AS estimate").select(
        *keys, "estimate.*"
    )


def interpolate_linear(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Linearly interpolate nulls in `value_col`. Leading and trailing nulls take the nearest non-null value."""
    non_null_point = f"IF({value_col} IS NULL, NULL, struct({position_col} AS at, {value_col} AS value))"

    def last_non_null_expr(direction: str) -> str:
        return f"last({non_null_point}, true) OVER (PARTITION BY {sql_list(keys)} ORDER BY {position_col} {direction})"

    interpolated = f"before.value + (after.value - before.value) * try_divide({position_col} - before.at, after.at - before.at)"
    return (
        df.withColumns(
            {
                "before": expr(last_non_null_expr("ASC")),
                "after": expr(last_non_null_expr("DESC")),
            }
        )
        .withColumn(
            value_col,
            expr(f"coalesce({value_col}, {interpolated}, before.value, after.value)"),
        )
        .drop("before", "after")
    )


def fill_gaps(ledger: DataFrame) -> DataFrame:
    """`commune, month, sector, region, mwh, method` without holes between a commune's first and last month.

    Where a commune is billed under several spellings or regions in a month, the first row stands for it.
    """
    deduplicated = top_n_per_key(
        ledger, ["commune", "month"], ["region", "billed_name"]
    )
    weights = seasonal_weights(ledger).drop("mwh")
    pattern_filled = fill_from_pattern(
        densify_months(deduplicated).join(
            weights, ["region", "month", "sector"], "left"
        )
    )
    filled = interpolate_linear(
        pattern_filled,
        ["commune", "sector"],
        "(12 * year(month) + month(month))",
        "mwh",
    )
    return filled.fillna({"method": "linear"})
