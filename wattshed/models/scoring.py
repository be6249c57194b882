"""Scoring rows with a trained network, and serialising networks for storage in tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer, size

from wattshed.models.network import ACTIVATIONS, Layer, predict_variants
from wattshed.operators.curves import TIMESTAMPS_COLUMN
from wattshed.operators.scaling import Extremes, scaled_columns
from wattshed.sources.readers import require_columns

# Maps input names to constants that override each row's values.
Scenario = Mapping[str, float]

LAYERS_TYPE = pa.list_(
    pa.struct(
        [
            ("activation", pa.string()),
            ("weights", pa.list_(pa.list_(pa.float64()))),
            ("bias", pa.list_(pa.float64())),
        ]
    )
)


def layers_to_records(layers: Iterable[Layer]) -> list[dict]:
    """Serialise layers to plain records matching `LAYERS_TYPE`."""
    return [
        {
            "activation": layer.activation,
            "weights": layer.weights.tolist(),
            "bias": layer.bias.tolist(),
        }
        for layer in layers
    ]


def layers_from_records(records: Iterable[Mapping]) -> list[Layer]:
    """Deserialise layers from the output of `layers_to_records`."""
    layers = [
        Layer(r["activation"], np.array(r["weights"]), np.array(r["bias"]))
        for r in records
    ]
    if unknown := {layer.activation for layer in layers} - set(ACTIVATIONS):
        raise ValueError(f"unknown activations: {sorted(unknown)}")
    return layers


def to_matrix(
    columns: Iterable[pa.Array | pa.ChunkedArray], dtype: type = np.float64
) -> np.ndarray:
    """Stack numeric Arrow columns into a matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype
    ).T


def predict_scenarios(
    layers: Sequence[Layer],
    input_cols: Sequence[str],
    features: np.ndarray,
    scenarios: Mapping[str, Scenario],
) -> pa.StructArray:
    """Return the network's output on `features` under each scenario, or null for rows with a missing input.

    Rows that a scenario does not change, such as when removing a sector that a commune lacks, are not recomputed.
    """
    variants = [
        {i: overrides[name] for i, name in enumerate(input_cols) if name in overrides}
        for overrides in scenarios.values()
    ]
    null_mask = np.isnan(features).any(axis=1)
    outputs = predict_variants(layers, features, variants)
    return pa.StructArray.from_arrays(
        [pa.array(output, mask=null_mask) for output in outputs], list(scenarios)
    )


def shape_type(scenarios: Iterable[str]) -> str:
    """Return the Spark DDL type of the result of `predict_scenarios`."""
    return f"struct<{', '.join(f'{scenario}: double' for scenario in scenarios)}>"


class Scorer(Protocol):
    """Interface for models that predict a load shape for each row."""

    def score(self, df: DataFrame, scenarios: Mapping[str, Scenario]) -> DataFrame:
        """Add the struct column `shape`, with the model's output under each scenario."""


@dataclass(frozen=True)
class ShapeModel:
    """A network with its input order and the min-max ranges used to scale its temperature inputs."""

    name: str
    inputs: Sequence[str]
    extremes: Extremes
    layers: Sequence[Layer]

    def score(self, df: DataFrame, scenarios: Mapping[str, Scenario]) -> DataFrame:
        """Score rows with temperatures in Celsius. Only the input columns are sent to Python, once for all scenarios.

        Rows from `pack_daily_arrays` are scored in packed form, which is far cheaper, then exploded to hourly rows.
        """
        require_columns(df, self.inputs, f"the input of model {self.name}")
        if TIMESTAMPS_COLUMN in df.columns:
            return self._score_days(df, scenarios)
        layers, input_cols = self.layers, self.inputs

        @arrow_udf(shape_type(scenarios))
        def predict_shape(*columns: pa.Array) -> pa.Array:
            return predict_scenarios(layers, input_cols, to_matrix(columns), scenarios)

        scaled = scaled_columns(self.extremes)
        return df.withColumn(
            "shape",
            predict_shape(*(scaled.get(column, column) for column in input_cols)),
        )

    def _score_days(
        self, daily_df: DataFrame, scenarios: Mapping[str, Scenario]
    ) -> DataFrame:
        layers = self.layers
        input_cols = self.inputs
        extremes = self.extremes
        array_cols = [
            column
            for column, dtype in daily_df.dtypes
            if dtype.startswith("array") and column != TIMESTAMPS_COLUMN
        ]

        @arrow_udf(f"array<{shape_type(scenarios)}>")
        def predict_shapes(hours_per_day: pa.Array, *columns: pa.Array) -> pa.Array:
            counts = hours_per_day.to_numpy()
            matrix = np.empty((len(input_cols), counts.sum()))
            for name, column, values in zip(input_cols, columns, matrix):
                raw_values = (
                    pc.list_flatten(column) if name in array_cols else column
                ).to_numpy(zero_copy_only=False)
                values[:] = (
                    raw_values if name in array_cols else raw_values.repeat(counts)
                )
                if name in extremes:
                    low, high = extremes[name]
                    values[:] = (values - low) / (high - low or 1)
            offsets = pa.array(np.r_[0, counts.cumsum()], pa.int32())
            return pa.ListArray.from_arrays(
                offsets, predict_scenarios(layers, input_cols, matrix.T, scenarios)
            )

        # No day is empty, but a non-outer explode would make Spark infer a non-empty filter and run the UDF twice.
        hourly_df = daily_df.select(
            "*",
            posexplode_outer(
                predict_shapes(size(TIMESTAMPS_COLUMN), *input_cols)
            ).alias("place", "shape"),
        )
        hourly_values = {column: expr(f"{column}[place]") for column in array_cols} | {
            "ts": expr(f"{TIMESTAMPS_COLUMN}[place]")
        }
        return hourly_df.withColumns(hourly_values).drop(TIMESTAMPS_COLUMN, "place")


def with_prediction(df: DataFrame, model: Scorer) -> DataFrame:
    """Add `prediction`, the model's output for each row with no scenario overrides."""
    return (
        model.score(df, {"own": {}})
        .withColumn("prediction", expr("shape.own"))
        .drop("shape")
    )
