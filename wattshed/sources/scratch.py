"""Intermediate tables under `spark.checkpoint.dir`, which outlive any executor and end with the application."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattshed.session import get_shared_dir
from wattshed.sources.files import HadoopFileSystem


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty temporary directory shared by all executors and return its path."""
    scratch_dir = f"{get_shared_dir(spark)}/wattshed-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, scratch_dir).make_scratch(scratch_dir)
    return scratch_dir


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` as temporary Parquet and read it back.

    Unlike a checkpoint, the result is columnar and has a known size. Spark broadcasts it in a
    join only if that size is under `spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_in_buckets(
    df: DataFrame, key: str, num_buckets: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Materialize `df` bucketed by `key`, with one file per bucket sorted by `key` and then `sort_cols`.

    Spark knows the partitioning, so identically bucketed tables can be repeatedly unioned, grouped and windowed by the
    key without another shuffle. Bucketing requires a catalog table, which is dropped once the DataFrame is resolved.
    """
    spark = df.sparkSession
    table_name = f"wattshed_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key, *sort_cols)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_dir(spark)}/rows",
        compression="zstd",
    )
    try:
        # Spark preserves bucketing through a union only if the columns have no table qualifiers.
        return spark.table(table_name).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
