"""Tests for reading and scoring a directory of per-zone files. The bad files are corrupted deliberately."""

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import hour, read_report, rows, write_source
from wattshed.plans.zone_files import score_zone_files
from wattshed.sources.keyed_files import read_keyed_files


def write(path: Path, **columns: list) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=70_000)
    return path


def corrupt_last_row_group(path: Path) -> None:
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    offset = metadata.row_group(metadata.num_row_groups - 1).column(0).data_page_offset
    content[offset : offset + 40] = b"\xff" * 40
    path.write_bytes(content)


@pytest.mark.parametrize("in_memory_bytes", [1 << 30, 0])
def test_bad_files_are_reported_and_yield_no_rows(spark, tmp_path, in_memory_bytes):
    write(tmp_path / "RÍO SUR.parquet", v=[1.0, 2.0], unused=["a", "b"])
    write(tmp_path / "100% A+B.v2.parquet", v=[3])
    write(tmp_path / "zone=O%27HIGGINS %2F 2" / "part-0.parquet", v=[4.0])
    write(tmp_path / "no rows.parquet", v=pa.array([], pa.float64()))
    write(tmp_path / "other columns.parquet", w=[5.0])
    write(tmp_path / "words.parquet", v=["six"])
    corrupt_last_row_group(
        write(tmp_path / "torn.parquet", v=[float(n) for n in range(150_000)])
    )
    (tmp_path / "text.parquet").write_text("v\n7\n")
    (tmp_path / "empty.parquet").touch()
    (tmp_path / "_SUCCESS").touch()

    result = read_keyed_files(
        spark, str(tmp_path), {"v": "double"}, "zone", in_memory_bytes=in_memory_bytes
    )
    assert rows(result.rows, "v", "zone") == [
        (1, "RÍO SUR"),
        (2, "RÍO SUR"),
        (3, "100% A+B.v2"),
        (4, "O'HIGGINS / 2"),
    ]
    assert dict(rows(result.files.dropna(), "zone", "status")) == {
        **dict.fromkeys(("words", "torn", "text", "empty"), "unreadable"),
        "other columns": "missing_column",
    }
    assert result.files.where("status = 'read'").count() == 4


def test_extracts_zone_from_path_with_regex(spark, frame, tmp_path):
    for zone in ("RÍO SUR", "A+B"):
        frame([(zone,)], "v string").write.parquet(
            str(tmp_path / f"val_{zone}.parquet")
        )
    result = read_keyed_files(
        spark, str(tmp_path), {"v": "string"}, "zone", r"/val_([^/]+)\.parquet"
    )
    assert rows(result.rows, "v", "zone") == [("A+B", "A+B"), ("RÍO SUR", "RÍO SUR")]


def test_valid_files_are_scored_and_exported_despite_corrupt_file(spark, tmp_path):
    """The network outputs the scaled temperature, so at 20 and 30 degrees the predictions are 11 and 12."""
    identity_layer = {"activation": "linear", "weights": [[1.0]], "bias": [0.0]}
    write_source(
        tmp_path,
        "shape_model",
        [("line", ["temp_lag0"], [10.0] * 8, [30.0] * 8, [identity_layer])],
    )
    inputs = {
        "ts": [hour(0), hour(1)],
        "temp_lag0": [20.0, 30.0],
        "mu": [10.0] * 2,
        "sigma": [2.0] * 2,
    }
    write(
        tmp_path / "zone_files" / "LA UNIÓN.parquet", **inputs, demand_mwh=[12.0, 9.0]
    )
    write(tmp_path / "zone_files" / "OREL.parquet", **inputs)
    (tmp_path / "zone_files" / "VALE.parquet").write_bytes(b"PAR1 cut off")

    output_dir = tmp_path / "out"
    export_dir = str(tmp_path / "export")
    assert rows(
        score_zone_files(spark, str(tmp_path), str(output_dir), export_dir=export_dir)
    ) == [
        ("LA UNIÓN", "scored", 2, 21, 23, 2),
        ("OREL", "missing_column", *[None] * 4),
        ("VALE", "unreadable", *[None] * 4),
    ]
    assert pd.read_parquet(export_dir).predicted_mwh.tolist() == [11, 12]
    assert (
        read_report(output_dir, "bad_zone_files").set_index("zone").reason["OREL"]
        == "it lacks demand_mwh"
    )
    with pytest.raises(FileExistsError):
        score_zone_files(spark, str(tmp_path), export_dir=export_dir)
