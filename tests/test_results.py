"""Tests for reconstruction options, validation reports, publishing and error metrics."""

import hashlib
from pathlib import Path

import pandas as pd
import pytest

from tests.support import hour, read_json_report, read_report, rows, list_versions
from wattshed import sql
from wattshed.domain import sector_columns
from wattshed.operators import evaluation
from wattshed.plans import reconstruction, validation

YEARLY_SCHEMA = "region string, year int, total_gwh double, " + ", ".join(
    f"{c} double" for c in sector_columns("gwh")
)


def test_disabling_lag_wrapping_only_changes_hours_after_a_gap(
    spark, data_dir, tmp_path
):
    wrapped = reconstruction.reconstruct_region_demand(
        spark, data_dir, str(tmp_path), [2025]
    ).toPandas()
    (counts,) = read_json_report(tmp_path, "region_hours_without_input")
    assert set(wrapped.ts.dt.year) == {2025} and counts["hours"] == len(wrapped)
    assert (list_versions(tmp_path, "region_hourly")[-1] / "year=2025").is_dir()
    missing_counts = counts["without_shares"], counts["without_temperatures"]
    assert (
        0 < max(missing_counts) <= wrapped.total_mwh.isna().sum() <= sum(missing_counts)
    )

    unwrapped = reconstruction.reconstruct_region_demand(
        spark, data_dir, years=[2025], wrap_lags=False
    ).toPandas()
    after_warmup = unwrapped[unwrapped.ts >= "2025-01-01 07:00"].merge(
        wrapped, on=["region", "ts"]
    )
    assert 0 < len(after_warmup) < len(wrapped)
    pd.testing.assert_series_equal(
        after_warmup.total_mwh_x, after_warmup.total_mwh_y, check_names=False
    )


def test_hourly_export_is_readable_by_pandas(spark, data_dir, tmp_path):
    hourly_df = reconstruction.reconstruct_region_demand(
        spark, data_dir, export_dir=str(tmp_path / "hours")
    )
    exported = pd.read_parquet(tmp_path / "hours")
    assert (
        list(exported.columns) == hourly_df.columns
        and len(exported) == hourly_df.count() > 0
    )


def test_year_without_weather_data_returns_no_rows(spark, data_dir, tmp_path):
    assert reconstruction.reconstruct_commune_demand(
        spark, data_dir, str(tmp_path), [2030]
    ).isEmpty()
    assert read_json_report(tmp_path, "commune_hours_without_input")[0]["hours"] == 0


def test_annual_layer_preserves_geometry(spark, data_dir, tmp_path):
    reconstruction.region_annual_layer(spark, data_dir, str(tmp_path))
    written = spark.read.parquet(
        str(list_versions(tmp_path, "region_annual")[-1])
    ).select("region", "geometry")
    assert written.subtract(
        spark.read.parquet(f"{data_dir}/region_layer.parquet").select(*written.columns)
    ).isEmpty()


def test_validation_writes_reports_and_manifest_with_valid_checksums(
    spark, data_dir, tmp_path
):
    results = validation.validate_against_balance(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert read_report(tmp_path, "validation_summary").sectors_passing.tolist() == [
        results.passes.sum()
    ]
    errors = read_report(tmp_path, "balance_ape")
    assert (
        len(read_report(tmp_path, "balance_not_positive"))
        == (errors.reference_gwh <= 0).sum()
    )
    manifest = read_json_report(tmp_path, "validation_manifest")
    assert {entry["role"] for entry in manifest} == {"input", "model", "output"}
    for entry in manifest:
        content = Path(entry["path"].removeprefix("file:")).read_bytes()
        assert (entry["size_bytes"], entry["sha256"]) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_mape_is_null_if_any_percentage_error_is_undefined(frame):
    annual = frame(
        [("A", 2024, 102, 11, 5, 1, 1, 1), ("B", 2024, 96, 7, 5, 1, 1, 1)],
        YEARLY_SCHEMA,
    )
    balance = [
        ("A", 2024, 100, 10, 0, 1, 1, 1, False),
        ("B", 2024, 100, 10, 5, 1, 1, 1, True),
    ]
    expected = frame(balance, YEARLY_SCHEMA + ", projected boolean")
    mape_df = evaluation.strict_mean_errors(
        evaluation.percentage_errors(annual, expected), expected
    )
    mape = dict(rows(mape_df, "sector", "mape_pct"))
    assert (mape["Total"], mape["R"], mape["C"]) == (
        pytest.approx(3),
        pytest.approx(20),
        None,
    )


def test_mape_threshold_is_exclusive_and_total_is_not_counted_as_a_sector(frame):
    errors = {"R": 4.69, "C": 5.87, "P": 34.999, "I": 35.0, "T": None, "Total": 1.0}
    mape_df = frame(errors.items(), "sector string, mape_pct double").selectExpr(
        "*", "2024 AS year", "16 AS regions"
    )
    results = evaluation.sector_verdicts(mape_df, 2024)
    assert rows(results.where("passes"), "sector") == [("C",), ("P",), ("R",)]
    assert (
        rows(results, "sectors_passing", "passing_pct", "majority")
        == [(3, 60.0, True)] * 5
    )
