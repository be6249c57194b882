"""Regional shares from the yearly energy balance, and their projection to unpublished years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from wattshed.domain import (
    HISTORY_YEARS,
    SHARE_INPUTS,
    TARGET_YEARS,
    sector_columns,
    sql_list,
)
from wattshed.operators import sectors
from wattshed.operators.joins import map_codes, cross_join_items
from wattshed.operators.quality import is_invalid_share_sum, require_empty
from wattshed.operators.trends import (
    add_missing_years,
    backtest_trends,
    resolve_shares,
    with_clamped_year,
)
from wattshed.plans.run import Run, step
from wattshed.plans.territory import load_region_codes
from wattshed.plans.weather import get_weather_hours
from wattshed.session import checkpoint


def _with_balance_shares(balance: DataFrame) -> DataFrame:
    return sectors.with_sector_shares(
        sectors.with_zone_share(balance, "year", "gwh"), "gwh"
    )


def load_observed_balance(run: Run) -> DataFrame:
    """Load sector and total GWh per `region_code` and published `year`."""
    return sectors.pivot_balance(run.source("energy_balance"))


def load_balance_with_shares(run: Run) -> DataFrame:
    """Load the observed balance and add its zone and sector shares."""
    return _with_balance_shares(load_observed_balance(run))


@step
def balance_shares(run: Run) -> DataFrame:
    """Return the share features per `region_code` and published `year`."""
    return run.stage(
        load_balance_with_shares(run).select("region_code", "year", *SHARE_INPUTS)
    )


@step
def extended_balance(run: Run, years: tuple[int, ...]) -> DataFrame:
    """Return energy and shares for published years, plus `projected` rows for any `years` missing for a region code."""
    extended = add_missing_years(
        load_observed_balance(run), ["region_code"], sector_columns("gwh"), years
    )
    return _with_balance_shares(checkpoint(sectors.with_total(extended, "gwh")))


def forecast_balance_from_prior_years(run: Run) -> DataFrame:
    """Forecast energy and shares for each published year using only the preceding years."""
    forecast = backtest_trends(
        load_observed_balance(run), ["region_code"], sector_columns("gwh")
    )
    return _with_balance_shares(checkpoint(sectors.with_total(forecast, "gwh")))


def with_region_shares(run: Run, df: DataFrame) -> DataFrame:
    """Join shares on `region_code` and year. Years outside the balance are clamped to its first or last year."""
    shares = balance_shares(run)
    with_share_year = with_clamped_year(df, shares, "share_year")
    return with_share_year.join(
        shares.withColumnRenamed("year", "share_year"),
        ["region_code", "share_year"],
        "left",
    )


def project_balance(
    spark: SparkSession, data_dir: str, years: Sequence[int] = TARGET_YEARS
) -> DataFrame:
    """Pivot the balance by sector, project each region's missing `years` from its trend, and derive shares."""
    balance = extended_balance(Run(spark, data_dir), tuple(years))
    return balance.select(
        "region_code",
        "year",
        "projected",
        *sector_columns("gwh"),
        "total_gwh",
        *SHARE_INPUTS,
    )


def resolve_region_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
    years: Sequence[int] = range(HISTORY_YEARS[0] - 1, TARGET_YEARS[-1] + 1),
) -> DataFrame:
    """Look up the shares for each `region` and `year` in `requests`, defaulting to all regions in `years`.

    Missing years are projected from the region's own trend. There is no fallback to other regions, so
    requests for a region with no published data are omitted from the result and reported.
    """
    run = Run(spark, data_dir, output_dir)
    if requests is None:
        requests = load_region_codes(run).selectExpr(
            "region", f"explode(array({sql_list(years)})) AS year"
        )
    observed = load_balance_with_shares(run)
    history = observed.selectExpr(
        "*", "region_code AS source", "make_date(year, 1, 1) AS month"
    )
    requests_with_codes = map_codes(
        requests.select("region", "year").distinct(), load_region_codes(run)
    )
    zone_requests = requests_with_codes.selectExpr(
        "region AS zone", "year", "region_code AS source"
    )
    resolved = run.stage(
        resolve_shares(zone_requests.dropna(), history, "gwh").withColumn(
            "year", year("month")
        )
    )
    unresolved = requests_with_codes.join(
        resolved.withColumnRenamed("zone", "region"), ["region", "year"], "left_anti"
    )
    run.report("unanswered_region_requests", unresolved)
    return resolved.selectExpr(
        "zone AS region", "year", "source AS region_code", "projected", *SHARE_INPUTS
    )


def hourly_region_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each region's yearly shares for every weather hour, and report regions without a code."""
    run = Run(spark, data_dir, output_dir)

    def check_zone_shares() -> None:
        share_sums = (
            balance_shares(run).groupBy("year").agg(expr("sum(zone_share) AS added"))
        )
        require_empty(
            share_sums.filter(is_invalid_share_sum("added")),
            "A year's zone shares add up to 1",
        )

    regions = load_region_codes(run)
    region_hours, *_ = run.together(
        lambda: cross_join_items(regions, get_weather_hours(run), "CAST(ts AS date)"),
        check_zone_shares,
        lambda: run.report(
            "regions_without_shares",
            regions.filter("region_code IS NULL").select("region"),
        ),
    )
    shares = with_region_shares(run, region_hours).select(
        "region", "ts", "share_year", *SHARE_INPUTS
    )
    return run.save("hourly_region_shares", shares)
