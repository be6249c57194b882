"""Tests that computations batched per day or shared across scenarios match their per-hour equivalents."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, hour, physical_plan, rows
from wattshed.domain import COMMUNE
from wattshed.models.network import (
    NetworkTrainer,
    TrainingConfig,
    predict,
    predict_variants,
)
from wattshed.models.scoring import ShapeModel
from wattshed.operators.curves import TIMESTAMPS_COLUMN, pack_daily_arrays
from wattshed.operators.weather import cell_inventory, celsius_grid
from wattshed.plans import reconstruction
from wattshed.plans.run import Run

HOURS = "zone string, share double, ts timestamp_ntz, temp_lag0 double, temp_lag1 double, flag int"
SCENARIOS = {
    "own": {},
    "without": {"share": 0.0},
    "mild": {"temp_lag0": 0.5, "share": 1.0},
}


def make_random_layers(num_inputs: int, hidden_sizes: tuple[int, ...] = (5, 3)) -> list:
    config = TrainingConfig(hidden_sizes)
    return NetworkTrainer(
        config,
        num_inputs,
        np.random.default_rng(0).normal(
            size=NetworkTrainer(config, num_inputs).state.shape
        ),
    ).layers


@pytest.mark.parametrize("hidden", [(), (200, 3)])
def test_predict_variants_matches_predict_on_overridden_inputs(hidden):
    layers = make_random_layers(4, hidden)
    inputs = np.random.default_rng(1).integers(0, 3, (700, 4)).astype(float)
    inputs[5, 3] = np.nan
    variants = [{}, {1: 0.0}, {2: 0.5, 0: 1.0}]
    baseline, *_ = outputs = predict_variants(layers, inputs, variants)
    for overrides, output in zip(variants, outputs, strict=True):
        modified_inputs = inputs.copy()
        modified_inputs[:, list(overrides)] = list(overrides.values())
        np.testing.assert_allclose(output, predict(layers, modified_inputs), atol=1e-10)
        is_unchanged = (modified_inputs == inputs).all(axis=1)
        np.testing.assert_array_equal(output[is_unchanged], baseline[is_unchanged])


@pytest.mark.parametrize(
    "order, days", [(["zone", "ts"], range(9, 10)), (["temp_lag1"], range(10, 200))]
)
def test_scoring_daily_arrays_matches_scoring_hourly_rows(frame, order, days):
    """The input has missing hours, a duplicate hour, a null temperature and a zone with a null share."""
    rng = random.Random(3)
    records = [
        (
            zone,
            share,
            hour(n, "2021-09-04"),
            None if n == 9 else 30 * rng.random(),
            rng.random(),
            n % 2,
        )
        for zone, share in (("a", 0.4), ("b", 0.0), ("c", None))
        for n in (*range(30), 29, 40, 71)
    ]
    hourly_df = frame(records, HOURS).repartition(1).sortWithinPartitions(*order)
    feature_ranges = {"temp_lag0": (10.0, 30.0), "temp_lag1": (0.5, 0.5)}
    model = ShapeModel(
        "small",
        ["temp_lag1", "share", "flag", "temp_lag0"],
        feature_ranges,
        make_random_layers(4),
    )
    packed_df = pack_daily_arrays(hourly_df.drop("share"), ["zone"])
    assert packed_df.count() in days
    packed_df = packed_df.join(hourly_df.select("zone", "share").distinct(), "zone")
    actual_df, expected_df = (
        model.score(df, SCENARIOS).select(*hourly_df.columns, "shape.*")
        for df in (packed_df, hourly_df)
    )
    assert_same_rows(actual_df, expected_df.toArrow())
    assert model.score(packed_df.filter("zone = 'none'"), SCENARIOS).isEmpty()


def test_communes_are_scored_as_daily_arrays_in_one_udf_pass(spark, data_dir):
    run = Run(spark, data_dir)
    daily_df = reconstruction._build_model_inputs(run, COMMUNE, (2024,))
    ((day_count, hour_count),) = rows(
        daily_df.selectExpr("count(*)", f"sum(size({TIMESTAMPS_COLUMN}))")
    )
    hourly_df = reconstruction._predict_hourly_demand(
        daily_df, reconstruction.supplied_model(run), COMMUNE
    )
    assert (
        hour_count == hourly_df.count() > 20 * day_count
        and physical_plan(hourly_df).count("ArrowEvalPython") == 1
    )


def test_monthly_bitmasks_set_correct_hour_bits_across_word_boundaries(frame):
    rng = random.Random(5)
    records = []
    expected_masks = defaultdict(lambda: [0, 0])
    for lon, sample_rate in ((0.0, 1), (0.1, 0.5)):
        for ts in (hour(n) for n in range(60 * 24) if rng.random() < sample_rate):
            has_value = rng.random() < 0.7
            bit = 1 << 24 * (ts.day - 1) + ts.hour
            records += [(ts, 0.0, lon, 280.0 if has_value else None)] * rng.choice(
                (1, 2)
            )
            expected_masks[lon, ts.month][0] |= bit
            expected_masks[lon, ts.month][1] |= bit * has_value
    grid_df = celsius_grid(
        frame(
            records,
            "valid_time timestamp_ntz, latitude double, longitude double, t2m double",
        )
    )

    def words_to_int(words: list[int]) -> int:
        return sum(word % 2**64 << 64 * index for index, word in enumerate(words))

    inventory = cell_inventory(grid_df).collect()
    assert {
        (row.longitude, row.month.month): [
            words_to_int(row.hours),
            words_to_int(row.known),
        ]
        for row in inventory
    } == expected_masks
