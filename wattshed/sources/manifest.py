"""File manifests with sizes and checksums, used to identify the inputs and outputs of a run later."""

import hashlib
import re
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, sha2

# Spark loads a whole file into memory to hash it. Larger files are streamed through a Python worker instead.
MAX_IN_MEMORY_BYTES = 256 * 1024 * 1024


class Dataset(NamedTuple):
    """A named file or directory and its role in a run."""

    name: str
    role: str
    path: str


def list_data_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return one row per data file, excluding marker and checksum files. Content is read only if selected."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a URI from a Spark file listing with PyArrow, for use inside a task."""
    # Hadoop leaves non-ASCII characters unescaped and uses the `s3a` scheme for S3.
    fs, path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="/:@%")
    )
    return fs.open_input_file(path)


def _compute_streaming_sha256(uris: pa.Array) -> pa.Array:
    digests = []
    for uri in uris.to_pylist():
        with open_file(uri) as stream:
            digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
    return pa.array(digests, pa.string())


def build_file_manifest(
    spark: SparkSession,
    datasets: Iterable[Dataset],
    in_memory_bytes: int = MAX_IN_MEMORY_BYTES,
) -> DataFrame:
    """Return `dataset, file_name, role, size_bytes, sha256, path` for every data file, hashing on the executors."""

    def list_dataset_files(dataset: Dataset) -> DataFrame:
        return list_data_files(spark, dataset.path).withColumns(
            {
                "dataset": lit(dataset.name),
                "role": lit(dataset.role),
                "uri": expr("_metadata.file_path"),
            }
        )

    files_df = reduce(DataFrame.unionByName, map(list_dataset_files, datasets))
    hashed_df = files_df.filter(f"length <= {in_memory_bytes}").withColumn(
        "sha256", sha2("content", 256)
    )
    large_files_df = files_df.filter(f"length > {in_memory_bytes}")
    if not large_files_df.isEmpty():
        hashed_df = hashed_df.unionByName(
            large_files_df.withColumn(
                "sha256", arrow_udf(_compute_streaming_sha256, "string")("uri")
            )
        )
    return hashed_df.selectExpr(
        "dataset",
        "substring_index(path, '/', -1) AS file_name",
        "role",
        "length AS size_bytes",
        "sha256",
        "path",
    )


def compute_fingerprint(spark: SparkSession, paths: list[str], settings: object) -> str:
    """Return a short hash that changes when `settings` change or a file is added, removed or rewritten."""
    listing_hash_df = list_data_files(spark, paths).selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(
        repr((listing_hash_df.first()[0], settings)).encode()
    ).hexdigest()[:16]
