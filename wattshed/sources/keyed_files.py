"""Read a directory with one Parquet file per zone in a single scan, with per-file error isolation.

Spark's built-in reader either fails on a corrupt file or silently keeps its first rows, and reads a missing column as
nulls. Instead, Spark loads the files as binary and its tasks decode them individually, recording a status for each.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.session import small_frame
from wattshed.sources.manifest import MAX_IN_MEMORY_BYTES, open_file
from wattshed.sources.schemas import Schema, to_ddl
from wattshed.sources.scratch import stage

STATUS_READ = "read"
STATUS_UNREADABLE = "unreadable"
STATUS_MISSING_COLUMN = "missing_column"


class KeyedFiles(NamedTuple):
    """The `rows` of all valid files, and all `files` with their `status` and `reason`. Both have the key and `path`."""

    rows: DataFrame
    files: DataFrame


def read_keyed_files(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    key: str,
    key_regex: str | None = None,
    in_memory_bytes: int = MAX_IN_MEMORY_BYTES,
) -> KeyedFiles:
    """Read the declared columns of every file under `input_dir`, deriving the `key` column from each file's path.

    The key is the first capture group of `key_regex` if given. Otherwise it is the value of a `<key>=<value>` partition
    directory, falling back to the file name without its extension. A file is either `read` in full or yields no rows:
    its status is `unreadable` if it is empty, not Parquet, corrupt or has incompatible types, and `missing_column` if
    it lacks a declared column. As usual in Spark, names starting with `_` or `.` are ignored. Files larger than
    `in_memory_bytes` are streamed.
    """
    binary_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        .load(input_dir)
    )
    small_files_df = binary_df.where(f"length <= {in_memory_bytes}").selectExpr(
        "_metadata.file_path AS uri", "content"
    )
    large_files_df = binary_df.where(f"length > {in_memory_bytes}").selectExpr(
        "_metadata.file_path", "binary(NULL)"
    )
    output_schema = StructType.fromDDL(
        f"uri string, status string, reason string, row struct<{to_ddl(schema)}>"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(*batch.columns):
                yield from _decode_file(uri.as_py(), content, arrow_schema)

    decoded_df = stage(
        small_files_df.union(large_files_df).mapInArrow(decode_batches, output_schema)
    )
    status_df = decoded_df.where("status IS NOT NULL").select(
        "uri", _normalize_path("uri"), "status", "reason"
    )
    paths_df = small_frame(
        spark, ((uri,) for uri in binary_df.inputFiles()), "uri string"
    ).select(_normalize_path("uri"))
    files_df = stage(
        paths_df.join(status_df, "path", "left").select(
            _extract_key("path", key, key_regex).alias(key),
            *(
                "path",
                "uri",
                coalesce("status", lit(STATUS_UNREADABLE)).alias("status"),
            ),
            expr(
                "IF(uri IS NULL, 'it is empty or could not be fetched', reason) AS reason"
            ),
        )
    )
    valid_files_df = files_df.where(f"status = '{STATUS_READ}'").select(
        "uri", key, "path"
    )
    rows_df = (
        decoded_df.where("status IS NULL")
        .join(valid_files_df, "uri")
        .select(key, "path", "row.*")
    )
    return KeyedFiles(rows_df, files_df.drop("uri"))


def _url_decode(column: Column) -> Column:
    return try_url_decode(replace(column, lit("+"), lit("%2B")))


def _normalize_path(uri_col: str) -> Column:
    """Normalize a URI to a plain path, because file listings and scans format URIs differently."""
    return _url_decode(regexp_replace(uri_col, r"^[\w.+-]+:(//[^/]*)?", "")).alias(
        "path"
    )


def _extract_key(path_col: str, key: str, key_regex: str | None) -> Column:
    if key_regex:
        return regexp_extract(path_col, key_regex, 1)
    partition_value = nullif(
        regexp_extract(path_col, f".*/{re.escape(key)}=([^/]+)/", 1), lit("")
    )
    return coalesce(
        _url_decode(partition_value),
        partition_value,
        regexp_extract(path_col, r"([^/]+?)(\.[^./]*)?$", 1),
    )


def _decode_file(
    uri: str, content: pa.Scalar, output_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a file's rows up to the first read error, followed by a single status row."""
    row_schema = pa.schema(output_schema.field("row").type)
    status = STATUS_READ
    reason = None
    try:
        with (
            pa.BufferReader(content.as_buffer()) if content.is_valid else open_file(uri)
        ) as source:
            parquet_file = pq.ParquetFile(source, page_checksum_verification=True)
            if missing_columns := [
                name
                for name in row_schema.names
                if name not in parquet_file.schema_arrow.names
            ]:
                status, reason = (
                    STATUS_MISSING_COLUMN,
                    f"it lacks {', '.join(missing_columns)}",
                )
            for batch in (
                ()
                if missing_columns
                else parquet_file.iter_batches(columns=row_schema.names)
            ):
                rows, nulls = batch.select(row_schema.names).cast(row_schema), pa.nulls(
                    len(batch), pa.string()
                )
                yield pa.record_batch(
                    [pa.repeat(uri, len(batch)), nulls, nulls, rows.to_struct_array()],
                    schema=output_schema,
                )
    except (pa.ArrowException, OSError, ValueError, KeyError) as error:
        status, reason = STATUS_UNREADABLE, " ".join(str(error).split())
    yield pa.RecordBatch.from_pylist(
        [{"uri": uri, "status": status, "reason": reason}], output_schema
    )
