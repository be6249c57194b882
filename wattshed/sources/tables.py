"""Versioned output tables that support overwrite, append and upsert without deleting files.

Every write goes to a new numbered directory, `version=000007.full` or `version=000008.delta`, and is committed
once Spark writes its `_SUCCESS` marker there. The current snapshot is the latest full version plus subsequent
deltas, so a failed job leaves the previous snapshot intact and a job can read the table it overwrites.
Versions are stored under `_versions`, which file readers skip, so a direct read cannot mix old and new rows.
A table supports one writer at a time; cleanup of superseded versions is left to the storage retention policy.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wattshed.operators.joins import upsert_rows
from wattshed.session import small_frame
from wattshed.sources.files import HadoopFileSystem

_VERSION_DIR_PATTERN = re.compile(r"version=(\d+)\.(full|delta)(?:\.(\w+))?")

# An upsert compacts the table after this many deltas to keep reads cheap.
MAX_DELTAS = 16
# Whole-partition and append-only deltas cost a reader only one directory listing each, so their limit is much higher.
MAX_LISTED_DELTAS = 1000

_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    "parquet": {"compression": "zstd"},
}
_OPTIONAL_PARQUET_FEATURES = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
    "parquet.size.statistics.enabled",
)


class _Version(NamedTuple):
    number: int
    is_full: bool
    label: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A versioned table under `path`. If `key` is set, new rows replace all earlier rows with the same key.

    If the key is the table's only partition column, each partition is read only from its latest version.

    A write can have a `label`, such as a micro-batch ID. If the latest version already has that
    label, the write is skipped, which makes retries idempotent.

    Parquet dictionary encoding and statistics are disabled for the `plain` columns. This saves time on numeric
    columns that come in long runs and are never filtered on.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    plain: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def label(self) -> str:
        """Return the label of the latest committed version, or an empty string if there is none."""
        latest = self._latest()
        return latest.label if latest else ""

    def has_label(self, label: str) -> bool:
        """Return whether the latest committed version has `label`."""
        return bool(label) and self.label() == label

    def folder(self) -> str:
        """Return the directory of the latest committed version, for tools that read the files directly."""
        return self._current()[-1].folder

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with `rows`."""
        if not self.has_label(label):
            self._write(rows, "full", label)

    def replace_with_file(
        self, file_name: str, content: bytes, label: str = ""
    ) -> None:
        """Overwrite the table with one small, pre-serialized file, without running a Spark job."""
        version_dir = self._next_folder("full", label)
        self._files.create(f"{version_dir}/{file_name}", content)
        self._files.create(f"{version_dir}/_SUCCESS")

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append `rows` as a delta, and compact the table if it has too many versions."""
        if not self.has_label(label):
            self._write(rows, "delta", label)
        if self._is_scattered():
            self._write(
                self.read(rows.schema).hint("rebalance", *self.partition_by),
                "full",
                label,
            )

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert `rows` by key. Only the changed rows are written."""
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be upserted")
        self.append(rows, label)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. With a `schema`, inference is skipped and an unwritten table reads as empty."""
        versions = self._current(required=schema is None)
        if not versions:
            return small_frame(self.spark, [], schema)
        base_dir, *delta_dirs = version_dirs = [version.folder for version in versions]
        if not (delta_dirs and self.key):
            df = self._load(version_dirs, schema)
        elif self._is_keyed_by_partition:
            latest_partitions = {
                name: f"{version_dir}/{name}"
                for version_dir in version_dirs
                for name in self._files.children(version_dir)
            }
            df = self._load([*latest_partitions.values()] or [base_dir], schema)
        else:
            updates_df = self._load(delta_dirs, schema)
            if len(delta_dirs) > 1:
                latest_versions_df = updates_df.groupBy(*self.key).agg(
                    expr("max(version) AS version")
                )
                updates_df = updates_df.join(
                    latest_versions_df, [*self.key, "version"], "left_semi"
                )
            df = upsert_rows(self._load([base_dir], schema), updates_df, self.key)
        return (
            df.select(*(f"`{name}`" for name in schema.names))
            if schema
            else df.drop("version")
        )

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    @property
    def _root(self) -> str:
        return f"{self.path}/_versions"

    @property
    def _is_keyed_by_partition(self) -> bool:
        return len(self.key) == 1 and list(self.key) == list(self.partition_by)

    def _is_scattered(self) -> bool:
        """Return whether the table needs compaction.

        A table without a key waits until its write count has doubled, to limit write amplification.
        """
        versions = self._current()
        if self.key:
            return len(versions) > (
                MAX_LISTED_DELTAS if self._is_keyed_by_partition else MAX_DELTAS
            )
        return len(versions) > min(
            max(versions[0].number, MAX_DELTAS), MAX_LISTED_DELTAS
        )

    def _newest_first(self) -> list[_Version]:
        """List all versions, including uncommitted ones, newest first."""
        matches = filter(
            None, map(_VERSION_DIR_PATTERN.fullmatch, self._files.children(self._root))
        )
        versions = (
            _Version(int(m[1]), m[2] == "full", m[3] or "", f"{self._root}/{m[0]}")
            for m in matches
        )
        return sorted(versions, reverse=True)

    def _is_finished(self, version: _Version) -> bool:
        return self._files.exists(f"{version.folder}/_SUCCESS")

    def _latest(self) -> _Version | None:
        return next(filter(self._is_finished, self._newest_first()), None)

    def _current(self, required: bool = True) -> list[_Version]:
        """Return the committed versions in the current snapshot, oldest first."""
        versions = []
        for version in filter(self._is_finished, self._newest_first()):
            versions.append(version)
            if version.is_full:
                break
        if required and not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[::-1]

    def _next_folder(self, version_type: str, label: str) -> str:
        next_number = 1 + max(
            (version.number for version in self._newest_first()), default=0
        )
        dir_name = f"version={next_number:06d}.{version_type}" + (
            f".{label}" if label else ""
        )
        if not _VERSION_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"a label holds only letters, digits and underscores, unlike {label!r}"
            )
        return f"{self._root}/{dir_name}"

    def _write(self, rows: DataFrame, version_type: str, label: str) -> None:
        writer = rows.write.format(self.file_format).options(
            **_FORMAT_OPTIONS.get(self.file_format, {})
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.options(
            **{
                f"{feature}#{column}": False
                for feature in _OPTIONAL_PARQUET_FEATURES
                for column in self.plain
            }
        )
        writer.partitionBy(*self.partition_by).save(
            self._next_folder(version_type, label)
        )

    def _load(self, paths: list[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read.options(
            basePath=self._root, **_FORMAT_OPTIONS.get(self.file_format, {})
        )
        return reader.load(paths, self.file_format, schema)
