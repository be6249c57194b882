"""Metered demand: hourly load of communes and regions, yearly totals and the national series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattshed.domain import COMMUNE, HISTORY_YEARS, ZONE_KEYS
from wattshed.functions.calendar import in_years, truncate_to_month
from wattshed.functions.numbers import convert_energy
from wattshed.operators import curves
from wattshed.operators.calendar import resample
from wattshed.operators.evaluation import explode_levels
from wattshed.operators.joins import (
    union_by_name,
    with_commune_key,
    with_commune_key_from_lookup,
)
from wattshed.operators.moments import fit_power_law, yearly_moments
from wattshed.operators.quality import summarise_days, summarise_years
from wattshed.plans.run import Run, step
from wattshed.plans.territory import select_as_zones, keyed_layer


@step
def metered_spellings(run: Run) -> DataFrame:
    """Build a lookup from raw `comuna` name to `commune` join key, to avoid computing the key per reading."""
    spellings = run.source("commune_demand").select("comuna").distinct()
    return run.stage(with_commune_key(spellings)).filter("commune IS NOT NULL")


def meter_readings(run: Run, years: Sequence[int] | None = None) -> DataFrame:
    """Return the meter readings as `comuna, ts, demand_mwh`, optionally filtered to `years`."""
    readings = run.source("commune_demand").selectExpr(
        "comuna", "valid_time AS ts", "demanda_mwh AS demand_mwh"
    )
    return readings if years is None else readings.filter(in_years("ts", years))


def commune_load(run: Run, years: Sequence[int] | None = None) -> DataFrame:
    """Sum the readings to `commune, ts, demand_mwh`, including duplicate and negative readings."""
    readings = with_commune_key_from_lookup(
        meter_readings(run, years).filter("demand_mwh IS NOT NULL"),
        metered_spellings(run),
    )
    return (
        readings.filter("commune IS NOT NULL")
        .groupBy("commune", "ts")
        .agg(expr("sum(demand_mwh) AS demand_mwh"))
    )


@step
def summed_readings(run: Run, years: range | None) -> DataFrame:
    """Build `commune_load` as a `level, zone, day, curve` table bucketed by zone, in a single scan.

    Readings are pre-aggregated to one curve per raw name and day before the shuffle and key derivation.
    Readings without a commune are kept under a null zone.
    """
    readings = curves.with_day_and_hour(meter_readings(run, years))
    daily_curves = readings.groupBy("comuna", "day").agg(
        curves.aggregate_to_curve("sum(demand_mwh)")
    )
    zone_curves = select_as_zones(
        with_commune_key(daily_curves), COMMUNE, "day", "curve"
    ).repartition(run.zone_buckets, "zone")
    return run.stage_by_zone(
        zone_curves.groupBy(*ZONE_KEYS, "day").agg(curves.sum_curves())
    )


@step
def metered_communes(run: Run) -> DataFrame:
    """Return the `commune` key of every name in the readings, across all years. May contain duplicates."""
    if not run.sums_all_readings:
        return metered_spellings(run).select("commune")
    return run.stage(
        summed_readings(run, None).selectExpr("zone AS commune").dropna().distinct()
    )


def aggregate_region_load(load: DataFrame, communes: DataFrame) -> DataFrame:
    """Sum commune load to `region, ts, demand_mwh, communes`, using `communes` as the region lookup."""
    by_region_hour = load.join(communes, "commune").groupBy("region", "ts")
    return by_region_hour.agg(
        expr("sum(demand_mwh) AS demand_mwh"), expr("count(*) AS communes")
    )


def aggregate_national_monthly_demand(demand: DataFrame) -> DataFrame:
    """Sum raw or pre-aggregated `meter_readings` to `month, national_mwh`, including rows without a commune."""
    return demand.groupBy(truncate_to_month("ts").alias("month")).agg(
        expr("sum(demand_mwh) AS national_mwh")
    )


def aggregate_daily_readings(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate readings to one row per raw commune name and day, then add the `commune` key."""
    return with_commune_key(
        summarise_days(readings, ["comuna"], "valid_time", *aggregates)
    )


def normalize_system_series(system_demand: DataFrame) -> DataFrame:
    """Return the national series as `ts, net_mwh, renewable_mwh, gross_mwh`. Supports streaming DataFrames."""
    return system_demand.selectExpr(
        "fecha_hora AS ts",
        "demanda_neta_mwh AS net_mwh",
        "gen_erv_mwh AS renewable_mwh",
        "demanda_neta_mwh + gen_erv_mwh AS gross_mwh",
    )


def regional_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the meter readings to an hourly series per region, and report commune names that have no region."""
    run = Run(spark, data_dir, output_dir)
    spellings, communes = run.together(
        lambda: metered_spellings(run),
        lambda: run.stage(
            keyed_layer(run, "commune_layer").select("commune", "region")
        ),
    )
    region_demand, _ = run.together(
        lambda: run.save(
            "regional_hourly_demand", aggregate_region_load(commune_load(run), communes)
        ),
        lambda: run.report(
            "communes_without_region", spellings.join(communes, "commune", "left_anti")
        ),
    )
    return region_demand


def annual_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metered GWh per year at commune, regional and national level, in a single scan."""
    run = Run(spark, data_dir)
    readings = run.source("commune_demand").filter("demanda_mwh IS NOT NULL")
    daily_totals = aggregate_daily_readings(readings, expr("sum(demanda_mwh) AS mwh"))
    with_regions = daily_totals.join(
        keyed_layer(run, "commune_layer").select("commune", "region"), "commune"
    )
    annual_totals = summarise_years(
        explode_levels(with_regions), ZONE_KEYS, ["mwh"], "commune"
    )
    annual_totals = annual_totals.withColumn(
        "total_gwh", convert_energy("mwh", "MWh", "GWh")
    )
    return annual_totals.selectExpr(
        *ZONE_KEYS, "year", "total_gwh", "members AS communes", "hours"
    )


def resample_system_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the national series to daily sums and monthly means. Empty periods are included with null values."""
    series = normalize_system_series(Run(spark, data_dir).source("system_demand"))

    def resample_to_grain(grain: str, agg_func: str) -> DataFrame:
        aggregates = [
            expr(f"{agg_func}({column}) AS {column}")
            for column in ("net_mwh", "gross_mwh")
        ]
        resampled = resample(
            series, [], grain, expr("count(*) AS row_count"), *aggregates
        )
        return resampled.selectExpr(f"'{grain}' AS grain", "*")

    return union_by_name(
        [resample_to_grain("day", "sum"), resample_to_grain("month", "avg")]
    ).fillna({"row_count": 0})


def fit_deviation_power_law(
    spark: SparkSession, data_dir: str, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Fit the power law used by reconstruction, `sigma = a * mu ** b`, over the metered commune-years."""
    return fit_power_law(
        yearly_moments(commune_load(Run(spark, data_dir), years), ["commune"])
    )
