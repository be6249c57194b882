"""Tests for the training jobs on the sample tables, evaluated by accuracy on held-out years."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import read_json_report, run_sql, list_versions
from wattshed import sql
from wattshed.domain import MODEL_INPUTS
from wattshed.models.network import TrainingConfig, huber_loss
from wattshed.plans import features, reconstruction
from wattshed.sources.tables import Table


def run_named_query(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, sql.build_job_sql(name)).to_pandas()


def loss_relative_to_zero_baseline(predictions: pd.DataFrame) -> float:
    return (
        huber_loss(predictions.prediction - predictions.target).mean()
        / huber_loss(predictions.target).mean()
    )


def test_training_matrix_shuffles_train_split_and_sorts_validation_split(
    spark, data_dir, tmp_path
):
    keyed = (
        features.global_training_set(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["level", "zone", "ts"])
    )
    matrix_dir = list_versions(tmp_path, "global_training_matrix")[-1]
    train, val = (
        pd.read_parquet(matrix_dir / f"split={split}") for split in ("train", "val")
    )
    assert list(train.columns) == [*MODEL_INPUTS, "target"]
    assert val.target.tolist() == keyed.target[keyed.split == "val"].tolist()
    ordered_targets = keyed.target[keyed.split == "train"].tolist()
    assert train.target.tolist() != ordered_targets and sorted(train.target) == sorted(
        ordered_targets
    )
    assert read_json_report(tmp_path, "global_scaler")[0]["inputs"] == list(
        MODEL_INPUTS
    )


def test_retraining_resumes_after_failure_and_reruns_on_config_change(
    spark, data_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reconstruction, "split_by_removal", raise_interrupted)
        reconstruction.retrain_and_reconstruct(spark, data_dir, str(tmp_path))
    completed_tables = [
        "sector_ledger",
        "zone_temperatures",
        "unscaled_training_set",
        "global_network",
    ]
    versions_before = [list_versions(tmp_path, table) for table in completed_tables]
    assert all(versions_before) and not list_versions(tmp_path, "region_hourly")

    drift = reconstruction.retrain_and_reconstruct(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert [
        list_versions(tmp_path, table) for table in completed_tables
    ] == versions_before
    assert list_versions(tmp_path, "region_hourly") and list_versions(
        tmp_path, "region_annual"
    )
    assert (drift.drift_pct.dropna() <= 15).mean() >= 0.5

    reconstruction.retrain_and_reconstruct(
        spark, data_dir, str(tmp_path), config=TrainingConfig(max_passes=1)
    )
    assert len(list_versions(tmp_path, "region_hourly")) == 2
