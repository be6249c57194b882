"""Data quality audits of the raw sources: completeness profiles and validation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from wattshed.domain import COMMUNE, NATION, NATIONAL_ZONE, ZONE_KEYS
from wattshed.functions.calendar import truncate_to_month, month_start
from wattshed.functions.numbers import parse_locale_number, percent_of
from wattshed.operators import linkage, quality
from wattshed.operators.joins import (
    union_by_name,
    with_commune_key,
    with_commune_key_from_lookup,
)
from wattshed.plans.billing import sector_ledger
from wattshed.plans.demand import (
    metered_spellings,
    aggregate_daily_readings,
    normalize_system_series,
)
from wattshed.plans.run import Run
from wattshed.plans.territory import select_as_zones, keyed_layer
from wattshed.session import checkpoint

# 2^14 HLL registers give a distinct count error of about 0.8%; percentile rank error is at most 1/2000.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2000

# The timestamp column of each hourly source, followed by its measure columns.
_HOURLY_MEASURES = {
    "commune_demand": ("valid_time", "demanda_mwh"),
    "system_demand": ("fecha_hora", "demanda_neta_mwh", "gen_erv_mwh"),
    "weather_grid": ("valid_time", "t2m"),
}


def profile_system_years(run: Run) -> DataFrame:
    """Compute yearly completeness metrics and energy totals for the national series."""
    by_year = normalize_system_series(run.source("system_demand")).groupBy(
        F.expr("year(ts) AS year")
    )
    yearly_stats = by_year.agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT ts) AS hours"),
        F.expr("count_if(gross_mwh IS NULL) AS null_rows"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("net_mwh", "renewable_mwh", "gross_mwh")
        ),
    )
    return quality.with_year_status(yearly_stats, flawed="row_count > hours")


def profile_panel_years(run: Run) -> DataFrame:
    """Compute yearly completeness metrics and energy totals for the meter readings across all communes."""
    agg_exprs = {
        "row_count": "count(*)",
        "negative_rows": "count_if(demanda_mwh < 0)",
        "null_rows": "count_if(demanda_mwh IS NULL)",
        "total_mwh": "sum(demanda_mwh)",
    }
    daily_stats = aggregate_daily_readings(
        run.source("commune_demand"),
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
    )
    yearly_stats = quality.summarise_years(
        daily_stats, [], list(agg_exprs), "commune"
    ).withColumnRenamed("members", "communes")
    return quality.with_year_status(yearly_stats)


def count_series_violations(run: Run, count_negatives: bool = False) -> DataFrame:
    """Count nulls, duplicate keys and, optionally, negative values in the three sources of energy totals."""
    source_specs = {
        "commune_demand": ("demanda_mwh", {"key": ["barra_id"], "hour": "valid_time"}),
        "system_demand": ("demanda_neta_mwh", {"hour": "fecha_hora"}),
        "energy_balance": ("valor", {"key": ["anio", "region_code", "sector"]}),
    }

    def check_source(source: str) -> DataFrame:
        df, (value_col, key_kwargs) = run.source(source), source_specs[source]
        rules = {
            "null_value": F.expr(
                " OR ".join(f"{column} IS NULL" for column in df.columns)
            )
        }
        if count_negatives:
            rules["negative_value"] = F.expr(f"{value_col} < 0")
        return quality.count_violations(df, rules, **key_kwargs).selectExpr(
            f"'{source}' AS source", "*"
        )

    return union_by_name(run.for_each(check_source, source_specs))


def check_source_contracts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations per raw source and validation rule. With `strict`, any violation fails the job."""
    run = Run(spark, data_dir)
    rules = {
        "tariff_billing": {"bad_period": month_start("anio", "mes").isNull()},
        "contract_sales": {
            "bad_period": month_start("anio", "nro_mes").isNull(),
            "bad_number": parse_locale_number("retiro_energia_mwh").isNull(),
        },
        "school_registry": {
            "unknown_ownership": F.expr(
                f"{linkage.IS_ACTIVE} AND {linkage.OWNERSHIP} = 'unknown'"
            )
        },
    }

    def check_source(source: str) -> DataFrame:
        return quality.count_violations(run.source(source), rules[source]).selectExpr(
            f"'{source}' AS source", "*"
        )

    results = union_by_name(
        [count_series_violations(run), *run.for_each(check_source, rules)]
    )
    if strict:
        results = checkpoint(results)
        quality.require_empty(
            results.filter("NOT passed"), "Every source obeys its rules"
        )
    return results


def system_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the national series per year: missing and duplicate hours, nulls, and net versus gross energy."""
    yearly_stats = profile_system_years(Run(spark, data_dir)).withColumn(
        "gap_pct", percent_of("gross_mwh - net_mwh", "net_mwh")
    )
    coverage_cols = [
        "row_count",
        "hours",
        "null_rows",
        "first_ts",
        "last_ts",
        "absent_hours",
        "status",
    ]
    return yearly_stats.select(
        "year", *coverage_cols, "net_mwh", "renewable_mwh", "gross_mwh", "gap_pct"
    )


def panel_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the meter readings per year: missing hours, commune count, negative and null readings, and energy."""
    count_cols = ["row_count", "hours", "communes", "negative_rows", "null_rows"]
    yearly_stats = profile_panel_years(Run(spark, data_dir))
    return yearly_stats.select(
        "year",
        *count_cols,
        "first_ts",
        "last_ts",
        "absent_hours",
        "status",
        "total_mwh",
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive missing hours in the national series and in each commune's readings."""
    run = Run(spark, data_dir)
    system_days = quality.summarise_days(run.source("system_demand"), [], "fecha_hora")
    national_days = system_days.selectExpr(
        f"'{NATION}' AS level", f"'{NATIONAL_ZONE}' AS zone", "day", "hour_mask"
    )
    commune_days = select_as_zones(
        aggregate_daily_readings(run.source("commune_demand")),
        COMMUNE,
        "day",
        "hour_mask",
    )
    return quality.find_missing_hour_ranges(
        national_days.union(commune_days.filter("zone IS NOT NULL")), ZONE_KEYS
    )


def commune_year_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the communes that have no meter readings for an entire year."""
    readings = Run(spark, data_dir).source("commune_demand")
    commune_years = readings.selectExpr("comuna", "year(valid_time) AS year").distinct()
    return quality.find_missing_years(
        checkpoint(with_commune_key(commune_years)), "commune"
    )


def approx_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the meter readings per month, using mergeable sketches to avoid shuffling the raw rows."""
    run = Run(spark, data_dir)
    readings = with_commune_key_from_lookup(
        run.source("commune_demand"), metered_spellings(run)
    )
    distinct_exprs = {
        "meters": "barra_id",
        "communes": "commune",
        "hours": "24 * day(valid_time) + hour(valid_time)",
    }
    monthly_stats = readings.groupBy(
        truncate_to_month("valid_time").alias("month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(demanda_mwh IS NULL) AS null_rows"),
        *(
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS})) AS {name}"
            )
            for name, expr in distinct_exprs.items()
        ),
        F.expr(
            f"percentile_approx(demanda_mwh, array(0.5, 0.99), {_PERCENTILE_ACCURACY}) AS percentiles"
        ),
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (percentiles)",
        "percentiles[0] AS p50_mwh",
        "percentiles[1] AS p99_mwh",
    )


def balance_outliers(
    spark: SparkSession,
    data_dir: str,
    ratio: float = quality.OUTLIER_RATIO,
    floor_gwh: float = quality.OUTLIER_FLOOR_GWH,
) -> DataFrame:
    """Flag large balance values that are many times their region and sector median, which suggests a unit error."""
    balance = Run(spark, data_dir).source("energy_balance")
    records = balance.selectExpr(
        "anio AS year", "region_code", "sector", "valor AS gwh"
    )
    outliers = quality.median_outliers(
        records, ["region_code", "sector"], "gwh", ratio, floor_gwh
    )
    return outliers.select(*records.columns, "median_gwh", "ratio")


def largest_balance_records(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` energy balance records by GWh."""
    balance = Run(spark, data_dir).source("energy_balance")
    records = balance.selectExpr(
        "anio AS year", "region_code", "sector", "valor AS gwh"
    ).dropna()
    return records.orderBy(desc("gwh"), "year", "region_code", "sector").limit(k)


def hourly_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure of the three hourly sources: rows, period, distinct hours, missing values and range."""

    def profile_source(source: str) -> DataFrame:
        time_col, *measure_cols = _HOURLY_MEASURES[source]
        unpivoted = run.source(source).unpivot(time_col, measure_cols, "measure", "raw")
        daily_stats = quality.summarise_days(
            unpivoted.withColumn("value", F.expr("nanvl(raw, NULL)")),
            ["measure"],
            time_col,
            F.expr("count(*) AS row_count"),
            F.expr("count_if(value IS NULL) AS missing_values"),
            F.expr("min(value) AS smallest"),
            F.expr("max(value) AS largest"),
        )
        return daily_stats.groupBy(lit(source).alias("source"), "measure").agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr("sum(bit_count(hour_mask)) AS hours"),
            F.expr("sum(missing_values) AS missing_values"),
            F.expr("min(smallest) AS smallest"),
            F.expr("max(largest) AS largest"),
        )

    run = Run(spark, data_dir)
    return union_by_name(run.for_each(profile_source, _HOURLY_MEASURES))


def commune_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which sources contain each commune, to find unmatched names and communes that need imputation."""
    run = Run(spark, data_dir)
    commune_layer = keyed_layer(run, "commune_layer")
    urban_layer = keyed_layer(run, "urban_layer")
    source_dfs = [
        sector_ledger(run).selectExpr("commune", "true AS billed"),
        metered_spellings(run).selectExpr("commune", "true AS metered"),
        commune_layer.selectExpr(
            "commune",
            "region",
            "true AS in_layer",
            "size(geometry) > 0 AS has_geometry",
        ),
        urban_layer.selectExpr("commune", "size(geometry) > 0 AS has_urban_area"),
    ]
    flags = ["in_layer", "has_geometry", "has_urban_area", "metered", "billed"]
    flag_aggs = [
        F.expr(f"coalesce(bool_or({flag}), false) AS {flag}") for flag in flags
    ]
    return (
        union_by_name(source_dfs)
        .groupBy("commune")
        .agg(F.expr("max(region) AS region"), *flag_aggs)
        .filter("in_layer OR metered")
    )
