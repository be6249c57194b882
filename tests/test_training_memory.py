"""Tests that model fitting does not cache training data in executor heap memory."""

import numpy as np
import pytest
from wattshed.models.huber import fit_huber


def test_fit_huber_does_not_persist_training_data(spark, monkeypatch):
    train_df = spark.range(20_000).selectExpr(
        "'train' AS split", "id / 1e4 AS x", "3 * id / 1e4 + id % 2 AS target"
    )
    monkeypatch.setattr(
        type(train_df), "persist", lambda *_: pytest.fail("rows were cached")
    )
    fit = fit_huber(train_df, ["x"])
    assert fit.rows == 20_000 and fit.coefficients == pytest.approx(
        {"x": 3, "intercept": 0.5}, abs=1e-3
    )
