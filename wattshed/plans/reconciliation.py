"""Reconciliation of billing data, meter readings, the national demand series and the energy balance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when

from wattshed.functions.calendar import add_hours, hours_in_year
from wattshed.functions.numbers import convert_energy, percent_of
from wattshed.operators.evaluation import extreme_years
from wattshed.operators.joins import map_codes, with_commune_key
from wattshed.operators.quality import find_missing_members, hours_present, is_member
from wattshed.plans.audits import (
    profile_panel_years,
    count_series_violations,
    profile_system_years,
)
from wattshed.plans.balance import load_observed_balance
from wattshed.plans.billing import sector_ledger
from wattshed.plans.demand import aggregate_daily_readings, normalize_system_series
from wattshed.plans.run import Run
from wattshed.plans.territory import keyed_layer, load_region_codes
from wattshed.session import checkpoint

SECTOR_SUBSETS = {"industry_transport": ("Industrial", "Transporte")}

_GAP_METRICS = (
    "balance_vs_net_pct",
    "balance_vs_gross_pct",
    "metered_minus_gross_twh",
    "metered_minus_balance_twh",
)


def _aggregate_metered_years(run: Run) -> DataFrame:
    """Sum `metered_mwh` by commune and year. A commune with several spellings has one row per spelling and year."""
    readings = run.source("commune_demand").filter("demanda_mwh IS NOT NULL")
    annual_readings = readings.groupBy("comuna", expr("year(valid_time) AS year"))
    annual_readings = annual_readings.agg(expr("sum(demanda_mwh) AS metered_mwh"))
    return checkpoint(with_commune_key(annual_readings)).filter("commune IS NOT NULL")


def _compare_sources_by_year(run: Run) -> DataFrame:
    system = profile_system_years(run).selectExpr(
        "year", "net_mwh", "gross_mwh", "status AS system_status"
    )
    panel = profile_panel_years(run).selectExpr(
        "year", "total_mwh AS metered_mwh", "status AS panel_status"
    )
    balance = run.source("energy_balance").groupBy(expr("anio AS year"))
    balance = balance.agg(
        convert_energy("sum(valor)", "GWh", "TWh").alias("balance_twh"),
        expr("1 AS published"),
    )
    annual_totals = system.join(panel, "year", "full").join(balance, "year", "full")
    twh_columns = {
        f"{measure}_twh": convert_energy(f"{measure}_mwh", "MWh", "TWh")
        for measure in ("net", "gross", "metered")
    }
    source_count_expr = (
        "nvl2(system_status, 1, 0) + nvl2(panel_status, 1, 0) + nvl2(published, 1, 0)"
    )
    comparison = annual_totals.withColumns(twh_columns).withColumns(
        {
            "balance_vs_net_pct": percent_of("balance_twh - net_twh", "net_twh"),
            "balance_vs_gross_pct": percent_of("balance_twh - gross_twh", "gross_twh"),
            "metered_minus_gross_twh": expr("metered_twh - gross_twh"),
            "metered_minus_balance_twh": expr("metered_twh - balance_twh"),
            "sources": expr(source_count_expr),
            "comparable": expr(
                f"{source_count_expr} = 3 AND system_status = 'Complete' AND panel_status = 'Complete'"
            ),
        }
    )
    status_columns = ["system_status", "panel_status", "sources", "comparable"]
    return comparison.select(
        "year", *twh_columns, "balance_twh", *_GAP_METRICS, *status_columns
    )


def audit_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the national series, meter readings and energy balance by year, and flag the comparable years.

    Nulls, duplicate keys and negative values are reported per source but not excluded from the totals.
    """
    run = Run(spark, data_dir, output_dir)
    comparison, _ = run.together(
        lambda: checkpoint(_compare_sources_by_year(run)),
        lambda: run.report(
            "source_defects", count_series_violations(run, count_negatives=True)
        ),
    )
    return comparison


def extreme_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years with the largest discrepancies between sources, in each direction and overall."""
    return extreme_years(
        _compare_sources_by_year(Run(spark, data_dir)), _GAP_METRICS, ["comparable"]
    )


def compare_common_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered and national gross demand on overlapping hours, so missing hours do not count as error."""
    run = Run(spark, data_dir)
    readings = run.source("commune_demand")
    system = normalize_system_series(run.source("system_demand")).groupBy("ts")
    system = system.agg(expr("true AS in_system"), expr("sum(gross_mwh) AS gross_mwh"))
    metered = readings.groupBy(expr("valid_time AS ts")).agg(
        expr("true AS is_metered"),
        expr("sum(demanda_mwh) AS metered_mwh"),
        expr("count_if(demanda_mwh < 0) AS negative_rows"),
    )
    commune_days = (
        aggregate_daily_readings(readings)
        .groupBy("commune", "day")
        .agg(expr("bit_or(hour_mask) AS hour_mask"))
    )
    commune_counts = (
        commune_days.groupBy("day", "hour_mask")
        .agg(expr("count(commune) AS communes"))
        .withColumn("hour", explode(hours_present()))
        .groupBy(add_hours("day", "hour").alias("ts"))
        .agg(expr("sum(communes) AS communes"))
    )
    hourly_totals = system.join(metered.join(commune_counts, "ts"), "ts", "full")
    overlap_filter = "FILTER (WHERE in_system AND is_metered)"
    sum_columns = ["gross_mwh", "metered_mwh", "negative_rows"]
    annual_totals = hourly_totals.groupBy(expr("year(ts) AS year")).agg(
        expr("count(in_system) AS system_hours"),
        expr("count(is_metered) AS metered_hours"),
        expr(f"count(*) {overlap_filter} AS common_hours"),
        *(
            expr(f"coalesce(sum({column}) {overlap_filter}, 0) AS {column}")
            for column in sum_columns
        ),
        expr(f"avg(communes) {overlap_filter} AS mean_communes"),
    )
    comparison = annual_totals.filter("common_hours > 0").withColumns(
        {
            "year_fraction": col("common_hours") / hours_in_year("year"),
            "gap_mwh": expr("metered_mwh - gross_mwh"),
            "gap_pct": percent_of("metered_mwh - gross_mwh", "gross_mwh"),
        }
    )
    coverage_columns = [
        "system_hours",
        "metered_hours",
        "common_hours",
        "year_fraction",
    ]
    return comparison.select(
        "year", *coverage_columns, *sum_columns, "mean_communes", "gap_mwh", "gap_pct"
    )


def billed_vs_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and metered energy per commune and year; a total missing from either source is null."""
    run = Run(spark, data_dir)
    ledger, metered = run.together(
        lambda: sector_ledger(run), lambda: _aggregate_metered_years(run)
    )
    billed = ledger.selectExpr(
        "commune", "year(month) AS year", "total_mwh AS billed_mwh"
    )
    grouped = billed.unionByName(metered, allowMissingColumns=True).groupBy(
        "commune", "year"
    )
    totals = grouped.agg(
        expr("sum(billed_mwh) AS billed_mwh"), expr("sum(metered_mwh) AS metered_mwh")
    )
    gap_expr = "billed_mwh - metered_mwh"
    return totals.withColumns(
        {
            "gap_mwh": expr(gap_expr),
            "gap_pct": percent_of(f"abs({gap_expr})", "metered_mwh"),
        }
    )


def metered_vs_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile metered regional energy with the balance. Regions without a code are keyed by name."""
    run = Run(spark, data_dir)
    metered_with_region = _aggregate_metered_years(run).join(
        keyed_layer(run, "commune_layer"), "commune"
    )
    metered = map_codes(
        metered_with_region, load_region_codes(run), on_miss="keep"
    ).select("region_code", "year", "metered_mwh")
    combined = metered.unionByName(load_observed_balance(run), allowMissingColumns=True)
    totals = combined.groupBy(expr("region_code AS zone"), "year").agg(
        convert_energy("sum(metered_mwh)", "MWh", "TWh").alias("metered_twh"),
        convert_energy("sum(total_gwh)", "GWh", "TWh").alias("balance_twh"),
    )
    return totals.withColumn(
        "error_pct", percent_of("metered_twh - balance_twh", "balance_twh")
    )


def _aggregate_subset_years(subset_rows: DataFrame) -> DataFrame:
    """Aggregate balance energy and coverage counts by `subset` and year. Subsets may overlap."""
    expected_pairs = subset_rows.groupBy("subset").agg(
        expr("count(DISTINCT region_code) * count(DISTINCT sector) AS possible")
    )
    annual_totals = subset_rows.groupBy("subset", expr("anio AS year")).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT region_code) AS regions"),
        expr("count(DISTINCT sector) AS sectors"),
        expr("count(DISTINCT region_code, sector) AS pairs"),
        convert_energy("coalesce(sum(valor), 0D)", "GWh", "MWh").alias("subset_mwh"),
    )
    return annual_totals.join(expected_pairs, "subset").selectExpr(
        "subset",
        "year",
        "row_count",
        "regions",
        "sectors",
        "possible - pairs AS missing_pairs",
        "subset_mwh",
    )


def balance_subsets_vs_system(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sector_subsets: Mapping[str, Sequence[str]] = SECTOR_SUBSETS,
) -> DataFrame:
    """Compare national net demand with the full balance, its main-grid regions and named sector subsets.

    Also counts the missing (region, sector) pairs per subset and year, and reports requested
    sectors and regions that never appear in the balance.
    """
    run = Run(spark, data_dir, output_dir)
    balance = run.source("energy_balance")
    main_grid = (
        run.source("region_layer")
        .filter("interconectada")
        .select("region", "region_code")
    )

    requested_sectors = sorted(
        {sector for sectors in sector_subsets.values() for sector in sectors}
    )
    missing_sectors = find_missing_members(
        balance, "sector", requested_sectors, "folded"
    ).selectExpr("'sector' AS kind", "name")
    missing_regions = main_grid.join(balance, "region_code", "left_anti").selectExpr(
        "'region'", "region"
    )
    run.report("absent_from_balance", missing_sectors.union(missing_regions))

    subset_labels = [lit("all"), expr("IF(region IS NULL, NULL, 'main_grid')")]
    subset_labels += [
        when(is_member("sector", sectors, "folded"), name)
        for name, sectors in sector_subsets.items()
    ]
    subset_rows = balance.join(main_grid, "region_code", "left").withColumn(
        "subset", explode(array(*subset_labels))
    )
    annual_totals = _aggregate_subset_years(subset_rows.filter("subset IS NOT NULL"))
    system = normalize_system_series(run.source("system_demand")).groupBy(
        expr("year(ts) AS year")
    )
    comparison = annual_totals.join(
        system.agg(expr("coalesce(sum(net_mwh), 0D) AS net_mwh")), "year"
    )
    return comparison.select(*annual_totals.columns, "net_mwh").withColumns(
        {
            "gap_mwh": expr("subset_mwh - net_mwh"),
            "pct_of_net": percent_of("subset_mwh", "net_mwh"),
        }
    )
