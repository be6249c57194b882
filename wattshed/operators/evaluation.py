"""Prediction error metrics and comparisons between sources of annual energy data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wattshed.domain import (
    COMMUNE,
    NATION,
    REGION,
    SECTORS,
    NATIONAL_ZONE,
    ZONE_KEYS,
    sql_list,
)
from wattshed.functions.numbers import convert_energy, percent_of

TOTAL = "Total"

# A sector passes validation when its MAPE across regions is below this percentage.
MAPE_LIMIT_PCT = 35.0

# Hours within this tolerance of the daily maximum are treated as tied for the peak.
PEAK_TIE_MWH = 1e-6


def error_metrics(
    hourly_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `hours, mae, rmse, bias` of `predicted_mwh` against `actual_mwh` per key, plus any `extra_aggs`."""
    error = "(predicted_mwh - actual_mwh)"
    return hourly_df.groupBy(*keys).agg(
        expr("count(*) AS hours"),
        expr(f"avg(abs{error}) AS mae"),
        expr(f"sqrt(avg({error} * {error})) AS rmse"),
        expr(f"avg{error} AS bias"),
        *extra_aggs,
    )


def explode_levels(df: DataFrame) -> DataFrame:
    """Explode each row with `commune` and `region` into commune, region and nation rows keyed by `level, zone`."""
    level_zone_pairs = (
        f"'{COMMUNE}', commune, '{REGION}', region, '{NATION}', '{NATIONAL_ZONE}'"
    )
    return df.selectExpr("*", f"stack(3, {level_zone_pairs}) AS (level, zone)")


def rollup_to_levels(hourly_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum `columns` per hour at commune, region and nation level, over the communes with data for that hour."""
    sums = [expr(f"sum({column}) AS {column}") for column in columns]
    return explode_levels(hourly_df).groupBy(*ZONE_KEYS, "ts").agg(*sums)


def errors_by_level(
    hourly_df: DataFrame, extra_sum_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Roll commune predictions up to each level, then compute error metrics and energy totals.

    `extra_aggs` are additional named aggregates, which may reference the hourly sums of `extra_sum_cols`.
    """
    rolled_up = rollup_to_levels(
        hourly_df, ["actual_mwh", "predicted_mwh", *extra_sum_cols]
    )
    totals = {
        f"{s}_twh": convert_energy(f"sum({s}_mwh)", "MWh", "TWh")
        for s in ("actual", "predicted")
    } | extra_aggs
    aliased_aggs = [column.alias(name) for name, column in totals.items()]
    errors = error_metrics(
        rolled_up, ZONE_KEYS, expr("avg(actual_mwh) AS mean_mwh"), *aliased_aggs
    )
    errors = errors.withColumn("nrmse_pct", percent_of("rmse", "mean_mwh"))
    return errors.select(*ZONE_KEYS, "hours", "mae", "rmse", "nrmse_pct", *totals)


def unpivot_sector_measures(
    wide_df: DataFrame, id_cols: Sequence[str], **measures: str
) -> DataFrame:
    """Unpivot to a row per `sector` plus a total row. `measures` maps output columns to measures such as `gwh`."""
    stack_rows = [
        sql_list(
            [f"'{s.upper()}'", *(f"{measure}_{s}" for measure in measures.values())]
        )
        for s in SECTORS
    ]
    stack_rows.append(
        sql_list([f"'{TOTAL}'", *(f"total_{measure}" for measure in measures.values())])
    )
    return wide_df.selectExpr(
        *id_cols,
        f"stack({len(stack_rows)}, {sql_list(stack_rows)}) AS (sector, {sql_list(measures)})",
    )


def absolute_percentage_error(estimate: str, reference: str) -> Column:
    """Return the absolute error of `estimate` as a percentage of `reference`, or null if `reference` is 0."""
    return percent_of(f"abs({estimate} - {reference})", f"abs({reference})")


def top_and_bottom_k(df: DataFrame, metric: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the `k` lowest and `k` highest rows by `metric`, labelled by `side` and ranked by `place`."""
    stacked = df.selectExpr(
        "*", f"stack(2, 'best', {metric}, 'worst', -{metric}) AS (side, standing)"
    )
    rank = expr(
        f"row_number() OVER (PARTITION BY side ORDER BY standing, {tie_breaker})"
    )
    return (
        stacked.dropna(subset="standing")
        .withColumn("place", rank)
        .filter(f"place <= {k}")
        .drop("standing")
    )


def extreme_years(
    report: DataFrame, metrics: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Find the `year` of each metric's largest, smallest and largest absolute `gap`. Ties go to the earliest year."""
    gaps = report.unpivot(
        ["year", *passthrough_cols], list(metrics), "metric", "gap"
    ).filter("gap IS NOT NULL")
    sort_keys = "'largest', -gap, 'smallest', gap, 'largest_absolute', -abs(gap)"
    extreme_row = expr(
        f"min_by(struct(year, gap, {sql_list(passthrough_cols)}), struct(standing, year)) AS chosen"
    )
    stacked = gaps.selectExpr("*", f"stack(3, {sort_keys}) AS (extreme, standing)")
    return (
        stacked.groupBy("metric", "extreme")
        .agg(extreme_row)
        .select("metric", "extreme", "chosen.*")
    )


def percentage_errors(model_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute the absolute percentage error of each region's annual GWh, per sector and in total.

    Both inputs have `region, year, total_gwh` and per-sector GWh columns; `reference_df` also has `projected`.
    The model's total is taken from `total_gwh`, not from the sum of its sectors.
    """
    keys = ["region", "year"]
    kind_expr = "IF(projected, 'projected', 'observed') AS reference_kind"
    reference_long = (
        unpivot_sector_measures(reference_df, [*keys, "projected"], reference_gwh="gwh")
        .selectExpr("*", kind_expr)
        .drop("projected")
    )
    joined = unpivot_sector_measures(model_df, keys, model_gwh="gwh").join(
        reference_long, [*keys, "sector"]
    )
    return joined.withColumn(
        "ape_pct", absolute_percentage_error("model_gwh", "reference_gwh")
    )


def strict_mean_errors(errors: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute MAPE per year and sector; null unless every region in `reference_df` has a non-null error."""
    region_counts = reference_df.groupBy("year").agg(expr("count(*) AS regions"))
    sector_stats = errors.groupBy("year", "sector").agg(
        expr("count(ape_pct) AS regions_defined"),
        expr("count_if(reference_kind = 'projected') AS projected_regions"),
        expr("avg(ape_pct) AS mean_pct"),
    )
    return sector_stats.join(region_counts, "year").selectExpr(
        "year",
        "sector",
        "regions",
        "regions_defined",
        "projected_regions",
        "IF(regions_defined = regions, mean_pct, NULL) AS mape_pct",
    )


def sector_verdicts(
    mean_errors: DataFrame, year: int, limit_pct: float = MAPE_LIMIT_PCT
) -> DataFrame:
    """Check whether each sector's unrounded MAPE in `year` is below the limit, and whether a majority pass."""
    results = mean_errors.filter(f"year = {year} AND sector != '{TOTAL}'")
    results = results.withColumn(
        "passes", expr(f"coalesce(mape_pct < {limit_pct}, false)")
    )
    with_pass_count = results.withColumn(
        "sectors_passing",
        expr("CAST(count_if(passes) OVER (PARTITION BY year) AS int)"),
    )
    return with_pass_count.selectExpr(
        "sector",
        "regions",
        "mape_pct",
        "passes",
        "sectors_passing",
        f"100 * sectors_passing / {len(SECTORS)} AS passing_pct",
        f"2 * sectors_passing > {len(SECTORS)} AS majority",
    )


def curve_errors(
    hourly_df: DataFrame, keys: Sequence[str], modelled_col: str, metered_col: str
) -> DataFrame:
    """Compute load, energy and peak errors per series and `year`, over the hours where both values are non-null.

    Percentages are relative to the metered mean or maximum, and null unless that is positive. `peak_hour_error` is the
    mean absolute difference between the hours at which the two curves first reach their daily maximum.
    """

    def peak_hour_expr(column: str) -> str:
        return f"min(hour(ts)) FILTER (WHERE {column} >= highest_{column} - {PEAK_TIE_MWH}D)"

    def percent_expr(numerator: str, denominator: str) -> str:
        return f"IF({denominator} > 0, 100 * ({numerator}) / ({denominator}), NULL)"

    valid_df = hourly_df.dropna(subset=[modelled_col, metered_col])
    hourly_errors = valid_df.selectExpr(
        "*", "date(ts) AS day", f"{modelled_col} - {metered_col} AS error"
    )
    daily_max_exprs = [
        f"max({c}) OVER (PARTITION BY {', '.join(keys)}, day) AS highest_{c}"
        for c in (modelled_col, metered_col)
    ]
    daily_stats = hourly_errors.selectExpr("*", *daily_max_exprs).groupBy(*keys, "day")
    daily_stats = daily_stats.agg(
        expr("count(*) AS hours"),
        expr("sum(error) AS error"),
        expr("sum(abs(error)) AS absolute"),
        expr("sum(error * error) AS squared"),
        expr(f"sum({metered_col}) AS energy"),
        expr(f"max({modelled_col}) AS modelled_peak"),
        expr(f"max({metered_col}) AS metered_peak"),
        expr(
            f"abs({peak_hour_expr(modelled_col)} - {peak_hour_expr(metered_col)}) AS shift"
        ),
    )
    return daily_stats.groupBy(*keys, expr("year(day) AS year")).agg(
        expr("sum(hours) AS hours"),
        expr("sum(absolute) / sum(hours) AS mae"),
        expr(
            f"{percent_expr('sqrt(sum(squared) / sum(hours))', 'sum(energy) / sum(hours)')} AS nrmse_pct"
        ),
        expr(f"{percent_expr('sum(error)', 'sum(energy)')} AS bias_pct"),
        expr(
            f"{percent_expr('max(modelled_peak) - max(metered_peak)', 'max(metered_peak)')} AS peak_error_pct"
        ),
        expr("avg(shift) AS peak_hour_error"),
    )
