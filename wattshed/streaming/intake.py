"""Streaming ingestion of meter readings: quarantine invalid records and deduplicate the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit

from wattshed.functions.calendar import truncate_to_month
from wattshed.operators.joins import (
    union_by_name,
    with_commune_key,
    with_commune_key_from_lookup,
)
from wattshed.plans.run import Run
from wattshed.sources.readers import stream_source
from wattshed.streaming.deliveries import FILES_PER_BATCH, process_available_batches

_VALID_READING_CONDITION = "commune IS NOT NULL AND demanda_mwh IS NOT NULL"


def stream_demand_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new meter readings to a table, quarantining those with a missing commune or demand value.

    Duplicate readings are stored once, however late they arrive. Each batch is deduplicated against the
    stored month partitions it touches, because streaming state would have to hold every reading ever seen.
    Returns monthly counts of received, quarantined, duplicate and stored rows, plus the stored MWh.
    """
    run = Run(spark, data_dir, output_dir)
    readings = stream_source(spark, data_dir, "commune_demand", files_per_batch)
    readings = readings.withColumn("month", truncate_to_month("valid_time"))
    readings_table = run.table("meter_readings", partition_by=["month"])
    quarantine_table = run.table("quarantined_readings")
    receipts_table = run.table("reading_receipts")
    receipt_schema = readings.selectExpr("month", "0L AS received").schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch{batch_id}"
        counts_df = batch_df.groupBy("month", "comuna").agg(
            expr("count(*) AS received")
        )
        counts_df = run.stage(with_commune_key(counts_df))
        keyed_df = with_commune_key_from_lookup(
            batch_df, counts_df.select("comuna", "commune").distinct()
        )

        def append_new_readings() -> None:
            valid_df = keyed_df.filter(_VALID_READING_CONDITION).selectExpr(
                *batch_df.columns, "true AS is_new"
            )
            if readings_table.exists():
                batch_months = counts_df.agg(collect_set("month")).first()[0]
                existing_df = readings_table.read(batch_df.schema).filter(
                    col("month").isin(batch_months)
                )
                valid_df = valid_df.unionByName(
                    existing_df.withColumn("is_new", lit(False))
                )
            # A single shuffle co-locates duplicates and limits the month partitions each task writes.
            grouped = valid_df.repartitionByRange(
                "month", "barra_id", "valid_time"
            ).groupBy(*batch_df.columns)
            readings_table.append(
                grouped.agg(expr("bool_and(is_new) AS is_new"))
                .filter("is_new")
                .drop("is_new"),
                batch_label,
            )

        run.together(
            append_new_readings,
            lambda: quarantine_table.append(
                keyed_df.filter(f"NOT ({_VALID_READING_CONDITION})").select(
                    *batch_df.columns
                ),
                batch_label,
            ),
            lambda: receipts_table.append(
                counts_df.select(*receipt_schema.names), batch_label
            ),
        )

    process_available_batches(run, "demand_intake", readings, process_batch)
    summary_inputs = [
        receipts_table.read(receipt_schema),
        quarantine_table.read(readings.schema).selectExpr(
            "month", "true AS quarantined"
        ),
        readings_table.read(readings.schema).select("month", "demanda_mwh"),
    ]
    by_month = union_by_name(summary_inputs).groupBy("month")
    return by_month.agg(
        expr("sum(received) AS received"),
        expr("count(quarantined) AS quarantined"),
        expr("sum(received) - count(quarantined) - count(demanda_mwh) AS repeats"),
        expr("count(demanda_mwh) AS stored"),
        expr("coalesce(sum(demanda_mwh), 0D) AS stored_mwh"),
    )
