"""Tests for gradients, training on synthetic load shapes, scoring and sector disaggregation."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import hour, rows
from wattshed.domain import SECTORS, sector_columns
from wattshed.models.huber import fit_huber
from wattshed.models.network import (
    EarlyStopping,
    Layer,
    NetworkTrainer,
    TrainingConfig,
    huber_loss,
)
from wattshed.models.scoring import ShapeModel
from wattshed.operators import disaggregation, moments, scaling
from wattshed.sources.readers import MissingColumnsError
from wattshed.sources.tables import Table

SMALL_CONFIG = TrainingConfig(
    (16, 8),
    learning_rate=0.01,
    batch_rows=16,
    block_batches=32,
    max_passes=15,
    patience=5,
)
EXAMPLES_SCHEMA = (
    "zone string, ts timestamp_ntz, split string, a double, b double, target double"
)


def make_synthetic_examples(
    target_fn, counts: dict[str, int], zone: str = "z"
) -> list[tuple]:
    splits = [split for split, count in counts.items() for _ in range(count)]
    inputs = np.random.default_rng(1).uniform(-1, 1, (len(splits), 2)).tolist()
    return [
        (zone, hour(n), split, a, b, target_fn(a, b))
        for n, (split, (a, b)) in enumerate(zip(splits, inputs))
    ]


@pytest.mark.parametrize("output", ["linear", "relu"])
def test_gradient_equals_finite_differences(output):
    config = TrainingConfig(hidden_units=(5, 4), output_activation=output)
    rng = np.random.default_rng(0)
    trainer = NetworkTrainer(
        config, 3, rng.normal(size=NetworkTrainer(config, 3).state.shape)
    )
    examples = rng.normal(size=(40, 4)) * 2
    gradient = trainer.gradient(examples).copy()
    numerical_gradient = []
    for index in range(len(gradient)):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            trainer.state[0, index] += delta
            losses.append(trainer.total_loss(examples) / len(examples))
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    assert gradient.any()
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_loss_plateau_halves_learning_rate_then_stops_training():
    stopping = EarlyStopping(
        TrainingConfig(
            learning_rate=1.0, patience=4, halve_rate_after=2, min_learning_rate=0.3
        )
    )
    history = [
        (stopping.improved_by(loss), stopping.rate, stopping.exhausted)
        for loss in (3, 4, 2, 2, 5, 5, 5)
    ]
    assert [improved for improved, _, _ in history] == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [rate for _, rate, _ in history] == [1, 1, 1, 1, 0.5, 0.5, 0.3]
    assert [exhausted for _, _, exhausted in history] == [False] * 6 + [True]


def test_huber_fit_raises_when_not_converged(frame):
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_huber(
            frame(
                make_synthetic_examples(lambda a, b: 9 * b**3, {"train": 50}),
                EXAMPLES_SCHEMA,
            ),
            ["a", "b"],
            max_passes=2,
        )


def test_huber_fit_minimizes_loss_with_outliers_and_collinear_features(frame):
    records = make_synthetic_examples(
        lambda a, b: 2 * a + 1 + b**3 + (500 if b > 0.9 else 0),
        {"train": 2000, "val": 50},
    )
    fit = fit_huber(
        frame(records, EXAMPLES_SCHEMA).selectExpr("*", "1 - a AS rest", "0D AS zero"),
        ["a", "rest", "zero"],
    )
    a, _, target = np.array([record[3:] for record in records[:2000]]).T
    errors = (
        fit.coefficients["a"] * a
        + fit.coefficients["rest"] * (1 - a)
        + fit.coefficients["intercept"]
        - target
    )
    assert (fit.rows, fit.loss) == (2000, pytest.approx(huber_loss(errors).mean()))
    np.testing.assert_allclose(
        [errors.clip(-1, 1).mean(), (errors.clip(-1, 1) * a).mean()], 0, atol=1e-3
    )


def test_scaler_fits_on_training_rows_only_and_is_invertible(frame):
    values = [
        ("a", "train", 10),
        ("a", "train", 20),
        ("a", "val", 40),
        ("flat", "train", 5),
        ("new", "val", 1),
    ]
    examples = frame(values, "zone string, split string, v double")
    scaled = scaling.scale_per_key(
        examples, scaling.fit_scaler(examples, ["zone"], ["v"]), ["zone"], ["v"]
    )
    restored = scaled.withColumns(
        scaling.inverse_scale_params("v_min", "v_max")
    ).selectExpr("zone", "v", "mu + sigma * v")
    assert rows(restored) == [("a", 0, 10), ("a", 1, 20), ("a", 3, 40), ("flat", 0, 5)]


def test_constant_readings_have_exactly_zero_stddev(frame):
    readings = [("stuck", hour(n), 0.7) for n in range(997)] + [("once", hour(0), 3.0)]
    load = frame(
        readings, "zone string, ts timestamp_ntz, demand_mwh double"
    ).repartition(7)
    moments_df = moments.yearly_moments(load, ["zone"])
    assert rows(moments_df, "mu", "sigma") == [(0.7, 0.0), (3.0, None)]
    assert (
        rows(moments.with_usable_sigma(moments_df), "sigma")
        == [(moments.MIN_SIGMA,)] * 2
    )


@pytest.fixture
def one_zone(frame):
    """Two rows for a year averaging 100 MWh per hour (40 residential), one with a temperature and one without."""
    columns = ", ".join(
        f"{name} double" for name in ("total_mwh", *sector_columns("mwh"), "temp_lag0")
    )
    annual_df = frame(
        [(2023, 876_000, 350_400, 525_600, 0, 0, 0, t) for t in (20.0, None)],
        f"year int, {columns}",
    )
    shares = [f"mwh_{sector} / total_mwh AS share_{sector}" for sector in SECTORS]
    return moments.with_power_law_moments(annual_df).selectExpr("*", *shares)


# Predicts 0.5 for the one_zone fixture, and 0.25 with its residential share removed.
LINEAR_MODEL = ShapeModel(
    "line",
    ["share_r", "temp_lag0"],
    {"temp_lag0": (10, 30)},
    [Layer("linear", np.array([[0.625, 0.5]]), np.zeros(1))],
)


def test_sector_split_matches_worked_example(one_zone):
    parameters = one_zone.select(
        "mu", "sigma", "mu_without_r", "sigma_without_r"
    ).first()
    assert parameters == pytest.approx((100, 20.239314, 60, 12.787868))
    without_temp, with_temp = rows(
        disaggregation.split_by_removal(one_zone, LINEAR_MODEL),
        "total_mwh",
        "mwh_r",
        "mwh_t",
    )
    assert with_temp == pytest.approx((110.119657, 46.922690, 0))
    assert without_temp == (None, None, None)


@pytest.mark.parametrize(
    "floor, signs", [("all", (0, 0)), ("sectors", (-1, 0)), ("none", (-1, -1))]
)
def test_floor_mode_controls_which_outputs_are_clipped_at_zero(one_zone, floor, signs):
    negative_model = replace(
        LINEAR_MODEL, layers=[LINEAR_MODEL.layers[0]._replace(bias=np.array([-50.0]))]
    )
    _, with_temp = rows(
        disaggregation.split_by_removal(one_zone, negative_model, floor),
        "total_mwh",
        "mwh_r",
    )
    assert tuple(np.sign(with_temp)) == signs


def test_missing_feature_column_fails_fast(one_zone):
    with pytest.raises(MissingColumnsError, match="temp_lag0"):
        disaggregation.split_by_removal(one_zone.drop("temp_lag0"), LINEAR_MODEL)
