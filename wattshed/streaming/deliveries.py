"""Helpers for running a streaming query over all available input files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from wattshed.functions.calendar import truncate_to_month
from wattshed.plans.run import Run

FILES_PER_BATCH = 1000


def process_available_batches(
    run: Run,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` on each micro-batch of new or updated rows until all available input is processed.

    The streaming checkpoint is stored alongside the outputs. After a restart, Spark replays the unfinished batch
    with the same batch ID, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{run.output_dir}/progress/{name}"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def update_running_totals(
    run: Run,
    name: str,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Add the sums that `aggregate` computes for each micro-batch to a table of running totals, and return that table.

    The table is the only state, so totals can grow with the data and accept late rows indefinitely. It is
    partitioned by the month of the key column `time_col`, and a batch reads and rewrites only the affected partitions.
    Each upsert is labeled with its batch ID, which prevents a replayed batch from being counted twice.
    """
    table = run.table(name, key=["period"], partition_by=["period"])
    columns = aggregate(stream_df).columns
    schema = (
        aggregate(stream_df).withColumn("period", truncate_to_month(time_col)).schema
    )
    sum_exprs = [
        expr(f"sum({column}) AS {column}") for column in columns if column not in key
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate(batch_df).withColumn(
            "period", truncate_to_month(time_col)
        )
        if table.exists():
            batch_totals_df = run.stage(totals_df)
            partition_filter = col("period").isin(
                batch_totals_df.agg(collect_set("period")).first()[0]
            )
            totals_df = (
                table.read(schema)
                .filter(partition_filter)
                .unionByName(batch_totals_df)
                .groupBy(*key, "period")
                .agg(*sum_exprs)
            )
        table.upsert(totals_df.hint("rebalance", "period"), f"batch{batch_id}")

    process_available_batches(run, name, stream_df, upsert_batch)
    return table.read(schema).drop("period")
