"""Projection of energy and shares to other years using least-squares linear trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, greatest, least, lit

from wattshed.domain import SHARE_INPUTS, sector_columns, sql_list
from wattshed.functions.numbers import floor_zero
from wattshed.operators.joins import fan_out
from wattshed.operators.sectors import pivot_sectors, with_sector_shares, with_total

_CALENDAR_MONTH = ("year(month) AS year", "month(month) AS month_no")


def fit_trends(
    history_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Fit a linear trend over `year` per key and value column, ignoring nulls, and compute any `extra_aggs`.

    A single year of data gives a slope of 0, so its value is used for every year.
    """
    trend_aggs = [
        expr(
            f"struct(regr_avgx({column}, year) AS year, regr_avgy({column}, year) AS value,"
            f" coalesce(regr_slope({column}, year), 0D) AS slope) AS {column}"
        )
        for column in value_cols
    ]
    return history_df.groupBy(*keys).agg(*trend_aggs, *extra_aggs)


def evaluate_trends(trends_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Replace each fitted trend with its prediction for the row's `year`, floored at 0."""
    predictions = {
        c: floor_zero(f"{c}.value + {c}.slope * (year - {c}.year)") for c in value_cols
    }
    return trends_df.withColumns(predictions)


def add_missing_years(
    history_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    years: Sequence[int],
) -> DataFrame:
    """Return the observed rows, plus a `projected` row for each of `years` that is missing for a key."""
    missing_years = sql_list(
        f"IF(bool_or(year = {year}), NULL, {year})" for year in set(years)
    )
    trends_df = fit_trends(
        history_df, keys, value_cols, expr(f"array({missing_years}) AS lacking")
    )
    projected_df = evaluate_trends(
        trends_df.withColumn("year", explode("lacking")).filter("year IS NOT NULL"),
        value_cols,
    )
    columns = (*keys, "year", *value_cols)
    observed_df = history_df.selectExpr(*columns, "false AS projected")
    return observed_df.unionByName(
        projected_df.selectExpr(*columns, "true AS projected")
    )


def backtest_trends(
    history_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Predict every `year` in `history_df` from a trend fitted only on each key's earlier years."""
    years = history_df.agg(collect_set("year")).scalar()
    training_df = (
        history_df.withColumn("years", years)
        .withColumn("target", explode("years"))
        .filter("year < target")
    )
    return evaluate_trends(
        fit_trends(training_df, [*keys, "target"], value_cols).withColumnRenamed(
            "target", "year"
        ),
        value_cols,
    )


def project_months(billing_df: DataFrame, key: str, years: Sequence[int]) -> DataFrame:
    """Return observed or projected monthly energy for `years`, pivoted from long format to one column per sector.

    A separate trend is fitted for each sector and calendar month, which preserves seasonality.
    """
    calendar_df = billing_df.selectExpr(key, "sector", "mwh", *_CALENDAR_MONTH)
    observed_by_year = sql_list(
        f"struct({year} AS year, max(IF(year = {year}, mwh, NULL)) AS observed)"
        for year in set(years)
    )
    trends_df = fit_trends(
        calendar_df,
        [key, "sector", "month_no"],
        ["mwh"],
        expr(f"array({observed_by_year}) AS wanted"),
    )
    monthly_df = evaluate_trends(
        trends_df.selectExpr("*", "inline(wanted)"), ["mwh"]
    ).selectExpr(
        key,
        "make_date(year, month_no, 1) AS month",
        "sector",
        "coalesce(observed, mwh) AS mwh",
    )
    return with_total(pivot_sectors(monthly_df, [key, "month"], "mwh"), "mwh")


def with_clamped_year(
    df: DataFrame, history_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the year of `ts` clamped to the range of `year` in `history_df`."""
    min_year, max_year = (
        history_df.agg(agg_func("year")).scalar() for agg_func in (F.min, F.max)
    )
    return df.withColumn(output_col, least(greatest(F.year("ts"), min_year), max_year))


def resolve_shares(
    requests_df: DataFrame, history_df: DataFrame, measure: str = "mwh"
) -> DataFrame:
    """Look up or project the shares for each `zone, year, source` request from its source's history.

    `history_df` has `source, month, zone_share` and the sector columns of `measure`; yearly rows are dated
    to January. A year present in the source returns only its observed months. Any other year returns every
    calendar month in the history, flagged as `projected`. Sector energy is projected before it is converted
    to shares, so that they still add up to 1. Each source is computed once, however many zones use it.
    """
    value_cols = [*sector_columns(measure), "zone_share"]
    calendar_df = history_df.selectExpr("source", *_CALENDAR_MONTH, *value_cols)
    source_years_df = requests_df.select("source", "year").distinct()
    observed_df = source_years_df.join(calendar_df, ["source", "year"]).withColumn(
        "projected", lit(False)
    )
    missing_df = source_years_df.join(calendar_df, ["source", "year"], "left_anti")
    trends_df = missing_df.join(
        fit_trends(calendar_df, ["source", "month_no"], value_cols), "source"
    )
    projected_df = evaluate_trends(trends_df, value_cols).withColumns(
        {"zone_share": expr("least(zone_share, 1D)"), "projected": lit(True)}
    )
    shares_df = with_sector_shares(
        with_total(observed_df.unionByName(projected_df), measure), measure
    )
    return fan_out(
        shares_df, requests_df, ["source", "year"], 12, spread_by="month_no"
    ).selectExpr(
        "zone",
        "make_date(year, month_no, 1) AS month",
        "source",
        "source != zone AS borrowed",
        "projected",
        *SHARE_INPUTS,
    )
