"""Streams give the batch answer, whatever the order of deliveries, their batching and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    hour,
    link_sources,
    rows,
    run_sql,
    list_versions,
    write_source,
)
from wattshed import sql
from wattshed.sources.tables import Table
from wattshed.streaming import intake, totals


def write_source_batch(
    folder: Path, source: str, number: int, delivery: pa.Table
) -> None:
    (folder / f"{source}.parquet").mkdir(exist_ok=True)
    pq.write_table(delivery, folder / f"{source}.parquet" / f"delivery{number}.parquet")


def run_with_crash_before_commit(job, *arguments) -> None:
    """Run a job that dies once a batch is written, before Spark has recorded the batch as done."""
    append = Table.append

    def append_and_die(*args, **kwargs):
        append(*args, **kwargs)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_and_die)
        job(*arguments)


@pytest.mark.parametrize(
    "job, sources",
    [
        (intake.stream_demand_intake, ["commune_demand"]),
        (totals.stream_daily_commune_demand, ["commune_demand"]),
        (totals.stream_tariff_ledger, ["tariff_billing"]),
        (totals.stream_system_vs_metered, ["commune_demand", "system_demand"]),
    ],
)
def test_shuffled_and_resent_deliveries_with_a_crash_between(
    spark, data_dir, tmp_path, job, sources
):
    def arrive(*numbers: int) -> None:
        for source in sources:
            table = pq.read_table(f"{data_dir}/{source}.parquet")
            parts = np.array_split(np.random.default_rng(4).permutation(len(table)), 3)
            for number in numbers:
                write_source_batch(
                    tmp_path,
                    source,
                    number,
                    table.take([*parts, parts[0][:500]][number]),
                )

    arguments = (
        spark,
        link_sources(data_dir, tmp_path, *sources),
        str(tmp_path / "out"),
    )
    arrive(0)
    job(*arguments)
    arrive(1)
    run_with_crash_before_commit(job, *arguments)
    arrive(2, 3)
    assert_same_rows(
        job(*arguments, files_per_batch=1),
        run_sql(tmp_path, sql.build_job_sql(job.__name__)),
    )


def test_a_batch_reads_and_writes_only_the_months_that_it_touches(spark, tmp_path):
    arguments = (spark, str(tmp_path), str(tmp_path / "out"))
    write_source(
        tmp_path,
        "commune_demand",
        [(1, hour(0), "Orel", 1.0), (1, hour(0, "2024-02-01"), "Orel", 2.0)],
    )
    totals.stream_daily_commune_demand(*arguments)
    (january,) = list_versions(tmp_path / "out", "daily_commune_demand")[0].glob(
        "period=2024-01-01/*.parquet"
    )
    intact = january.read_bytes()
    # Spoilt for the test, so that reading January would fail.
    january.write_bytes(bytes(len(intact)))
    write_source(
        tmp_path, "commune_demand", [(1, hour(5, "2024-02-01"), "orel", 4.0)], "late"
    )
    days = totals.stream_daily_commune_demand(*arguments)
    january.write_bytes(intact)
    assert rows(days, "readings", "demand_mwh") == [(1, 1), (2, 6)]
    written = list_versions(tmp_path / "out", "daily_commune_demand")[-1].glob(
        "period=*"
    )
    assert [folder.name for folder in written] == ["period=2024-02-01"]
