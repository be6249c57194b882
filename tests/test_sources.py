"""Tests for readers, output tables, CSV conversion, manifests and the CLI."""

import hashlib
import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    make_box_ring,
    hour,
    month,
    read_json_report,
    read_report,
    rows,
    run_sql,
    list_versions,
)
from wattshed import cli
from wattshed.plans import demand, territory, validation
from wattshed.sources import readers
from wattshed.sources.convert import convert_csv_folder
from wattshed.sources.manifest import Dataset, build_file_manifest, compute_fingerprint
from wattshed.sources.tables import MAX_DELTAS, Table
from wattshed.streaming import totals

KEY_VALUE_SCHEMA = "k int, v string"


def test_missing_column_or_source_fails_fast(spark, frame, tmp_path):
    frame([(2020, "N")], "anio int, region_code string").write.parquet(
        str(tmp_path / "energy_balance.parquet")
    )
    with pytest.raises(readers.MissingColumnsError, match="sector, valor"):
        readers.read_source(spark, str(tmp_path), "energy_balance")
    with pytest.raises(FileNotFoundError, match="school_registry"):
        readers.read_source(spark, str(tmp_path), "school_registry")


def test_reads_latin1_csv_by_column_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "año|lugar|valor\n2020.0|Ñuble|NaN\n20.5|x|1e2\n", "latin-1"
    )
    schema = {"year": "int", "place": "string", "value": "double"}
    df = readers.read_delimited(
        spark, str(tmp_path / "a.csv"), schema, "|", "ISO-8859-1", by_position=True
    )
    assert rows(df) == [(None, "x", 100.0), (2020, "Ñuble", None)]


def test_jobs_accept_csv_readings_and_json_communes(spark, tmp_path):
    lines = ["comuna,barra_id,valid_time,demanda_mwh"]
    lines += [f"{name},1,2024-01-01 00:00:00,2" for name in ("Orel", "órel ", "Sur")]
    (tmp_path / "commune_demand.csv").write_text("\n".join(lines), "utf-8")
    commune = {
        "cod_comuna": 1,
        "comuna": "ÓREL",
        "region": "NORTE",
        "geometry": [[make_box_ring(-70, -34, -69, -33)]],
    }
    (tmp_path / "commune_layer.json").write_text(json.dumps(commune))
    assert rows(demand.regional_hourly_demand(spark, str(tmp_path), str(tmp_path))) == [
        ("NORTE", hour(0), 4.0, 1)
    ]
    assert read_report(tmp_path, "communes_without_region").commune.tolist() == ["SUR"]
    centroids_df = territory.commune_area_centroid(spark, str(tmp_path))
    assert rows(centroids_df, "commune", "lon") == [("OREL", pytest.approx(-69.5))]


def test_batch_and_stream_parse_csv_edge_cases_consistently(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}mes;anio;region;comuna;tipo_clientes;remark;energia_kwh",
        "1;2020.0;Norte;Orel;Residencial;;1000",
        '1;2020;Norte;Orel;Residencial;"read\ntwice";2000',
    ]
    (tmp_path / "tariff_billing.csv").mkdir()
    assert totals.stream_tariff_ledger(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    (tmp_path / "tariff_billing.csv" / "first.csv").write_text(
        "\n".join(lines), "utf-8"
    )
    batch_df = readers.read_source(spark, str(tmp_path), "tariff_billing")
    assert rows(batch_df, "anio", "mes", "energia_kwh") == [
        (2020, 1, 1000),
        (2020, 1, 2000),
    ]
    streamed_df = totals.stream_tariff_ledger(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert rows(streamed_df, "month", "row_count", "mwh_r") == [(month(2020, 1), 2, 3)]


def test_malformed_record_fails_regardless_of_selected_columns(spark, tmp_path):
    csv_text = (
        'barra_id,comuna,valid_time,demanda_mwh\n1,"Orel\nSur",2024-01-01 00:00:00,2'
    )
    (tmp_path / "commune_demand.csv").write_text(csv_text)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        rows(readers.read_source(spark, str(tmp_path), "commune_demand"), "barra_id")
    multiline_spark = spark.newSession()
    multiline_spark.conf.set(readers.MULTILINE_SETTING, "commune_demand")
    assert rows(
        readers.read_source(multiline_spark, str(tmp_path), "commune_demand")
    ) == [(1, hour(0), "Orel\nSur", 2)]


def test_direct_parquet_read_never_mixes_table_versions(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    for value in ("old", "new"):
        table.replace(frame([(1, value)], KEY_VALUE_SCHEMA))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))
    assert rows(spark.read.parquet(table.folder())) == [(1, "new")]


def test_replace_is_atomic_and_never_deletes_files(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(frame([(1, "old")], KEY_VALUE_SCHEMA))
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(3).selectExpr("CAST(raise_error('lost executor') AS int) AS k")
        )
    assert rows(table.read()) == [(1, "old")]
    table.replace(table.read().selectExpr("k", "'new' AS v"))
    assert rows(table.read()) == [(1, "new")]
    assert original_files < set(tmp_path.rglob("*"))


def test_append_is_idempotent_per_label(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["k"])
    batch_df = frame([(1, "a")], KEY_VALUE_SCHEMA)
    assert rows(table.read(batch_df.schema)) == []
    for label in ("batch0", "batch0", "batch1"):
        table.append(batch_df, label)
    table.append(batch_df.limit(0), "batch2")
    assert rows(table.read(batch_df.schema)) == [(1, "a"), (1, "a")]


def test_upsert_keeps_latest_record_across_compaction(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "t"), key=["k"])
    expected = {}
    for n in range(MAX_DELTAS + 3):
        expected[n % 5] = f"v{n}"
        table.upsert(frame([(n % 5, f"v{n}")], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == sorted(expected.items())
    assert [folder.suffix for folder in list_versions(tmp_path, "t")[-3:]] == [
        ".full",
        ".delta",
        ".delta",
    ]


def test_appends_compact_at_growing_intervals_without_duplicating_rows(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("wattshed.sources.tables.MAX_DELTAS", 2)
    table = Table(spark, str(tmp_path / "t"), partition_by=["k"])
    records = [(n % 2, f"v{n // 4}") for n in range(8)]
    for n, row in enumerate(records):
        for _ in range(2):
            table.append(frame([row], KEY_VALUE_SCHEMA), f"batch{n}")
    assert rows(table.read(), "k", "v") == sorted(records)
    compacted_versions = [
        folder for folder in list_versions(tmp_path, "t") if ".full" in folder.suffixes
    ]
    assert [folder.suffix for folder in compacted_versions] == [".batch2", ".batch6"]
    assert len(list(compacted_versions[-1].glob("k=*/*.parquet"))) == 2


def test_conversion_preserves_edge_case_values_and_continues_after_bad_files(
    spark, tmp_path
):
    # Two files are deliberately invalid: one is empty, the other has text in a numeric column.
    contents = {
        "notes.csv": 'id,text\n1," Ñu\t"\n2,\n3,""\n3,""\n4,"a ""b"",\nc"\n',
        "empty.csv": "",
        "energy_balance.csv": "anio,region_code,sector,valor\nsoon,N,x,1\n",
        "readme.txt": "not a data set",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content, "utf-8")
    summary_df = convert_csv_folder(
        spark, str(tmp_path), str(tmp_path / "out"), multiline=True
    )
    assert rows(summary_df, "dataset", "status", "row_count") == [
        ("empty", "failed", None),
        ("energy_balance", "failed", None),
        ("notes", "converted", 5),
    ]
    converted_df = Table(spark, str(tmp_path / "out" / "notes")).read()
    assert rows(converted_df) == [
        (1, " Ñu\t"),
        (2, None),
        (3, ""),
        (3, ""),
        (4, 'a "b",\nc'),
    ]
    assert all((tmp_path / name).exists() for name in contents)


def test_in_memory_and_streamed_checksums_match_sha256(spark, tmp_path):
    contents = {"a.bin": b"x" * 10, "copy.bin": b"x" * 10, "big ñ%.bin": b"y" * 5000}
    for name, content in {
        **contents,
        "_SUCCESS": b"marker",
        ".a.bin.crc": b"checksum",
    }.items():
        (tmp_path / "year=2024").mkdir(exist_ok=True)
        (tmp_path / ("year=2024" if name in contents else "") / name).write_bytes(
            content
        )
    manifest_df = build_file_manifest(
        spark, [Dataset("d", "input", str(tmp_path))], in_memory_bytes=100
    )
    expected = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    assert rows(manifest_df, "file_name", "size_bytes", "sha256") == sorted(expected)


def test_manifest_lists_sample_datasets_with_checksums(spark, data_dir, tmp_path):
    manifest = validation.dataset_manifest(spark, data_dir, str(tmp_path)).collect()
    assert {row.dataset for row in manifest} == set(validation.MANIFEST_SOURCES)
    for row in manifest:
        assert (
            row.sha256
            == hashlib.sha256((Path(data_dir) / row.file_name).read_bytes()).hexdigest()
        )
    assert len(read_json_report(tmp_path, "dataset_manifest")) == len(manifest)


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    before = compute_fingerprint(spark, [str(tmp_path)], "settings")
    assert compute_fingerprint(spark, [str(tmp_path)], "settings") == before
    (tmp_path / "b").write_text("2")
    assert compute_fingerprint(spark, [str(tmp_path)], "settings") != before


def test_cli_stores_job_result_and_exports_plain_parquet(spark, data_dir, tmp_path):
    for k in (5, 3):
        cli.main(
            [
                "largest_balance_records",
                data_dir,
                str(tmp_path),
                "--set",
                f"k={k}",
                "--export",
                f"{tmp_path}/{k}",
            ]
        )
    assert Table(spark, str(tmp_path / "largest_balance_records")).read().count() == 3
    assert (
        len(pd.read_parquet(tmp_path / "3"))
        == len(run_sql(tmp_path, f"FROM '{tmp_path}/3/**/*.parquet'"))
        == 3
    )
    with pytest.raises(FileExistsError):
        cli.main(
            [
                "largest_balance_records",
                data_dir,
                str(tmp_path),
                "--export",
                f"{tmp_path}/3",
            ]
        )
