"""Materializes intermediate tables in the shared directory to truncate lineage and survive executor loss."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from wattshed.session import get_shared_dir
from wattshed.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be megabytes, so the writer starts checking the row group size at the first row.
_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

# A query reading at most `_SMALL_BYTES_PER_CORE` per core is small and writes one file per `_BYTES_PER_FILE` of input.
_SMALL_BYTES_PER_CORE = 16 << 20
_BYTES_PER_FILE = 256 << 10


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already sets this option."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _compact_if_small(rows: DataFrame) -> DataFrame:
    """Repartition the result of a small query to avoid writing a tiny file per shuffle partition."""
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if input_bytes > cores * _SMALL_BYTES_PER_CORE:
        return rows
    return rows.repartition(min(cores, math.ceil((input_bytes + 1) / _BYTES_PER_FILE)))


def stage(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a new folder under `spark.checkpoint.dir`, which ends with the application.

    The result has a measured size, so Spark broadcasts it in a join only while it is below
    `spark.sql.autoBroadcastJoinThreshold`, and shuffles it beyond.
    """
    return stage_with_metrics(rows)[0]


def stage_with_metrics(
    rows: DataFrame, /, gather: bool = True, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return the named SQL aggregates, observed during the write.

    With `gather=False`, small results are not repartitioned and each task writes its own rows. Use this for
    nondeterministic rows that could change when a task is retried.
    """
    spark = rows.sparkSession
    observation = Observation()
    rows = _compact_if_small(rows) if gather else rows
    if aggregates:
        rows = rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in aggregates.items())
        )
    staging_dir = f"{get_shared_dir(spark)}/wattshed-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, staging_dir).make_scratch(staging_dir)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_WRITE_OPTIONS).parquet(f"{staging_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows"), (
        observation.get if aggregates else {}
    )
