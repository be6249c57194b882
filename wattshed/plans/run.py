"""Execution context shared by the steps of a job: sources, output directory and memoized results."""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattshed.session import run_concurrently, get_task_count
from wattshed.sources import scratch
from wattshed.sources.exports import export_parquet
from wattshed.sources.files import HadoopFileSystem
from wattshed.sources.manifest import compute_fingerprint
from wattshed.sources.readers import has_source, locate_source, read_source
from wattshed.sources.tables import Table

log = logging.getLogger(__name__)

# Minimum input size per task when repartitioning a source that is expensive to process.
_BYTES_PER_TASK = 100_000

# Zones are unevenly distributed across buckets, so use several buckets per core to reduce skew.
_BUCKETS_PER_CORE = 2

# Rules for `apply_overrides`: a DataFrame, or a function that builds one from the uncorrected ledger.
# None falls back to the `ledger_corrections` source in the data directory, if present.
Corrections = DataFrame | Callable[[DataFrame], DataFrame] | None


class Run:
    """Context for a single job execution. Results are reused across runs only if they share a `label`.

    Jobs that aggregate all readings set `sums_all_readings`, so other steps reuse the aggregates and avoid a rescan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        label: str = "",
        corrections: Corrections = None,
        sums_all_readings: bool = False,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.label = label
        self.corrections = corrections
        self.sums_all_readings = sums_all_readings
        self.keeps_output = bool(output_dir)
        self.zone_buckets = get_task_count(spark, _BUCKETS_PER_CORE)
        self._output_dir = output_dir
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @classmethod
    def resumable(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        sources: Iterable[str],
        settings: object,
    ) -> "Run":
        """Create a run that resumes from `output_dir` if `settings` and the files of `sources` are unchanged."""
        if not output_dir:
            return cls(spark, data_dir)
        paths = [
            locate_source(spark, data_dir, name)[0]
            for name in sources
            if has_source(spark, data_dir, name)
        ]
        return cls(
            spark, data_dir, output_dir, compute_fingerprint(spark, paths, settings)
        )

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the memoized result for `key`, calling `compute` on first use. Thread-safe."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def together(self, *actions: Callable[[], Any]) -> list[Any]:
        """Run independent actions concurrently and return their results."""
        return run_concurrently(self.spark, *actions)

    def for_each(self, action: Callable[[Any], Any], items: Iterable) -> list[Any]:
        """Apply `action` to each item concurrently and return the results."""
        return self.together(*(partial(action, item) for item in items))

    def source(self, name: str) -> DataFrame:
        """Read a raw source and validate it against its declared schema."""
        return self.once(
            ("source", name), lambda: read_source(self.spark, self.data_dir, name)
        )

    def spread_source(self, name: str) -> DataFrame:
        """Read a raw source that is much more expensive to process than to scan, such as dirty text or polygons.

        The source is repartitioned if it has too few files to keep the cores busy.
        """
        df, (path, _) = self.source(name), locate_source(
            self.spark, self.data_dir, name
        )
        partitions_by_size = (
            HadoopFileSystem(self.spark, path).size(path) // _BYTES_PER_TASK
        )
        num_partitions = min(
            partitions_by_size, self.spark.sparkContext.defaultParallelism
        )
        return (
            df.repartition(num_partitions)
            if len(df.inputFiles()) < num_partitions
            else df
        )

    @property
    def scratch_dir(self) -> str:
        """This run's own folder under `spark.checkpoint.dir`."""
        return self.once("scratch", lambda: scratch.create_scratch_dir(self.spark))

    @property
    def output_dir(self) -> str:
        return str(self._output_dir or self.scratch_dir)

    def table(self, name: str, **table_options: Any) -> Table:
        """Return a handle to an output table; `table_options` are forwarded to `Table`."""
        return Table(self.spark, f"{self.output_dir}/{name}", **table_options)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to a scratch table, so Spark can choose a join strategy from its actual size."""
        return scratch.stage(rows)

    def stage_by_zone(self, daily_curves: DataFrame) -> DataFrame:
        """Materialize daily curves, bucketed and sorted by `zone`, so that such tables join without a shuffle."""
        return scratch.stage_in_buckets(
            daily_curves, "zone", self.zone_buckets, ["level", "day"]
        )

    def export(self, name: str, rows: DataFrame, export_dir: str | None) -> DataFrame:
        """Write plain Parquet to a new `export_dir`, by default under `exports`, and read it back."""
        return export_parquet(
            rows, export_dir or f"{self.output_dir}/exports/{name}-{generate_label()}"
        )

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
    ) -> DataFrame:
        """Overwrite an output table, tagged with `label` (default: the run's label), and read it back."""
        table = self.table(name, partition_by=partition_by)
        table.replace(rows, label or self.label)
        return table.read(rows.schema)

    def save_or_resume(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if a run with the same label already wrote it; otherwise build and save it."""
        table = self.table(name)
        return table.read() if table.has_label(self.label) else self.save(name, build())

    def saved_together(self, *names: str) -> bool:
        """Return whether these output tables were last written with the same non-empty label and so are consistent."""
        labels = {self.table(name).label() for name in names}
        return len(labels) == 1 and "" not in labels

    def report(self, name: str, rows: DataFrame, file_format: str = "csv") -> Table:
        """Write `rows` as a human-readable report under `reports`."""
        table = self.table(f"reports/{name}", file_format=file_format)
        table.replace(rows)
        return table

    def note(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log `metrics` and write them as JSON under `reports`."""
        log.info("%s: %s", name, metrics)
        self.table(f"reports/{name}").replace_with_file(
            "figures.json", json.dumps(metrics).encode()
        )


def generate_label() -> str:
    """Generate a unique label for tagging tables that must only be used together."""
    return uuid.uuid4().hex


def step(build: Callable[..., Any]) -> Callable[..., Any]:
    """Memoize a function per run. It must take a `Run` followed by hashable positional arguments."""

    @wraps(build)
    def wrapper(run: Run, *args: Hashable) -> Any:
        return run.once((build, args), lambda: build(run, *args))

    return wrapper
