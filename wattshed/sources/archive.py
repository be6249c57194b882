"""Incremental per-file summaries of a growing directory, persisted across runs so each file is summarized once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattshed.domain import sql_list
from wattshed.session import checkpoint, checkpoint_with_count
from wattshed.sources.manifest import list_data_files
from wattshed.sources.tables import Table

# Identifies one version of a file. It uses only listing metadata, so filtering on it prunes files without opening them.
_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_file_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and fingerprint (`stamp`) of each data file under `path`, without opening any file."""
    return list_data_files(spark, path).selectExpr(
        "path", f"{_FILE_FINGERPRINT_EXPR} AS stamp"
    )


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter a file-based DataFrame to the files whose fingerprint (`stamp`) is in `files_df`.

    The fingerprints are collected to the driver, which already holds the source's full file listing.
    """
    fingerprints = sql_list(
        f"{fingerprint}L"
        for (fingerprint,) in files_df.select("stamp").distinct().collect()
    )
    return df.filter(
        f"{_FILE_FINGERPRINT_EXPR} IN ({fingerprints})" if fingerprints else "false"
    )


def refresh_file_summaries(
    table: Table,
    path: str,
    source_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append summaries of new files to `table` and return the summaries of all files currently under `path`.

    `source_df` holds the data under `path`; only files missing from `table` are read. `summarize` receives rows
    tagged with their file's `stamp` and must not aggregate across files. A rewritten file counts as new, and
    summaries of deleted files are ignored. A file that yields no summary gets one row of nulls.
    """
    current_files_df = checkpoint(list_file_fingerprints(table.spark, path))
    schema = (
        current_files_df.select("stamp")
        .join(
            summarize(source_df.withColumn("stamp", expr(_FILE_FINGERPRINT_EXPR))),
            "stamp",
            "left",
        )
        .schema
    )
    new_files_df, new_file_count = checkpoint_with_count(
        current_files_df.select("stamp").subtract(
            table.read(schema).select("stamp").distinct()
        )
    )
    if new_file_count:
        summaries_df = summarize(
            filter_by_files(source_df, new_files_df).withColumn(
                "stamp", expr(_FILE_FINGERPRINT_EXPR)
            )
        )
        table.append(new_files_df.join(summaries_df, "stamp", "left"))
    return table.read(schema).join(current_files_df, "stamp", "left_semi")
