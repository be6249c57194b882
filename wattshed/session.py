"""Spark session configuration, shared directory, checkpointing and concurrent job helpers."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Hourly series and ledgers compress to a few bytes per row, so Spark's default minimum split size (4 MB) and
# minimum shuffle partition size (1 MB) would give one task millions of rows while other cores sit idle.
# Neither setting affects an input that is large enough to use all cores.
_DEFAULT_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_MAX_CONCURRENT_JOBS = 8

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("wattshed").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **_DEFAULT_SPARK_CONF,
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from `spark.checkpoint.dir`.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="wattshed-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass, for callers that choose a plan by size."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, expr("count(*) AS rows"))),
        observation.get["rows"],
    )


def small_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        per_core * spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
