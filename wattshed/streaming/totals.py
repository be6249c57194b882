"""Running totals of meter readings, billing and national demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.domain import OTHER_SECTOR
from wattshed.operators import billing
from wattshed.operators.joins import union_by_name
from wattshed.operators.sectors import pivot_sectors
from wattshed.plans.demand import aggregate_daily_readings, normalize_system_series
from wattshed.plans.run import Run
from wattshed.sources.readers import stream_source
from wattshed.streaming.deliveries import (
    FILES_PER_BATCH,
    process_available_batches,
    update_running_totals,
)


def _aggregate_daily_demand(readings: DataFrame) -> DataFrame:
    agg_exprs = {
        "readings": "count(*)",
        "negative_readings": "count_if(demanda_mwh < 0)",
        "demand_mwh": "sum(demanda_mwh)",
    }
    non_null_df = readings.filter("demanda_mwh IS NOT NULL")
    daily_df = aggregate_daily_readings(
        non_null_df, *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    by_commune_day = daily_df.filter("commune IS NOT NULL").groupBy("commune", "day")
    return by_commune_day.agg(*(F.expr(f"sum({name}) AS {name}") for name in agg_exprs))


def _aggregate_monthly_tariff_energy(feed: DataFrame) -> DataFrame:
    energy_df = (
        billing.tariff_energy(feed)
        .filter(f"sector != '{OTHER_SECTOR}'")
        .dropna(subset=list(billing.PLACE_MONTH))
    )
    # Non-residential billing rows are split across two sectors; exclude the public sector to avoid double counting.
    row_count_expr = F.expr("sum(row_count) FILTER (WHERE sector != 'P') AS row_count")
    monthly_df = pivot_sectors(energy_df, billing.PLACE_MONTH, "mwh", row_count_expr)
    return monthly_df.select(
        *billing.PLACE_MONTH, "row_count", "mwh_r", "mwh_c", "mwh_p"
    )


def stream_daily_commune_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily demand per commune, including late-arriving readings."""
    run = Run(spark, data_dir, output_dir)
    readings = stream_source(spark, data_dir, "commune_demand", files_per_batch)
    return update_running_totals(
        run,
        "daily_commune_demand",
        readings,
        _aggregate_daily_demand,
        ["commune", "day"],
        "day",
    )


def stream_tariff_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update signed monthly totals of regulated energy by location and sector."""
    run = Run(spark, data_dir, output_dir)
    feed = stream_source(spark, data_dir, "tariff_billing", files_per_batch)
    return update_running_totals(
        run,
        "tariff_ledger",
        feed,
        _aggregate_monthly_tariff_energy,
        billing.PLACE_MONTH,
        "month",
    )


def stream_system_vs_metered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Reconcile national gross demand with total metered demand for each hour present in both streams.

    Uses a union and an aggregation instead of a stream-stream join, so state stays at one row per hour
    however far one stream runs ahead of the other.
    """
    run = Run(spark, data_dir, output_dir)
    system_demand = normalize_system_series(
        stream_source(spark, data_dir, "system_demand", files_per_batch)
    )
    readings = stream_source(spark, data_dir, "commune_demand", files_per_batch)
    streams = [
        system_demand.selectExpr("ts", "true AS is_system", "gross_mwh"),
        readings.selectExpr("valid_time AS ts", "false AS is_system", "demanda_mwh"),
    ]
    by_hour = union_by_name(streams).groupBy("ts")
    hourly_totals = by_hour.agg(
        F.expr("count_if(is_system) AS system_rows"),
        F.expr("count_if(NOT is_system) AS readings"),
        F.expr("sum(gross_mwh) AS gross_mwh"),
        F.expr("sum(demanda_mwh) AS metered_mwh"),
    )
    matched_df = hourly_totals.filter("system_rows > 0 AND readings > 0").selectExpr(
        "*", "metered_mwh - gross_mwh AS gap_mwh"
    )
    # Each batch contains running totals rather than deltas, so the upsert is idempotent.
    table = run.table("system_vs_metered", key=["ts"])
    process_available_batches(
        run, "system_vs_metered", matched_df, lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read(matched_df.schema)
