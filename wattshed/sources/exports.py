"""Export results as plain Parquet for tools that cannot read versioned tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wattshed.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


def require_new_folder(spark: SparkSession, path: str | None) -> None:
    """Fail fast if the export path already exists. Do nothing if `path` is None."""
    if path and HadoopFileSystem(spark, path).exists(path):
        raise FileExistsError(
            f"{path} exists; an export neither replaces files nor mixes with them"
        )


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new directory as unversioned Parquet and return a DataFrame that reads it back."""
    require_new_folder(df.sparkSession, path)
    df.write.parquet(path)
    log.info("Exported to %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
