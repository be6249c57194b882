"""Tables of one row: a network with its scaler and input order, and the progress of its training."""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattshed.domain import TEMPERATURE_INPUTS
from wattshed.models.scoring import (
    LAYERS_TYPE,
    ShapeModel,
    layers_from_records,
    layers_to_records,
)
from wattshed.models.training import Progress
from wattshed.sources.tables import Table


def load_model(rows: DataFrame) -> ShapeModel:
    """Read a model from a table with the columns of the `shape_model` source."""
    found = rows.take(2)
    if len(found) != 1:
        raise ValueError("a model table holds exactly one row")
    (row,) = found
    extremes = dict(
        zip(TEMPERATURE_INPUTS, zip(row.temp_min, row.temp_max), strict=True)
    )
    return ShapeModel(
        row.model_name, row.features, extremes, layers_from_records(row.layers)
    )


def save_model(table: Table, model: ShapeModel, label: str = "") -> None:
    """Write a model in that same form. It is small and saved after most passes, so no job is run for it."""
    lows, highs = zip(*(model.extremes[column] for column in TEMPERATURE_INPUTS))
    row = {
        "model_name": [model.name],
        "features": [list(model.inputs)],
        "temp_min": [lows],
        "temp_max": [highs],
        "layers": pa.array([layers_to_records(model.layers)], LAYERS_TYPE),
    }
    _save_row(table, "model.parquet", row, label)


@dataclass(frozen=True)
class TrainingProgressTable:
    """The journal of the training that `label` names. What another training has left there is ignored."""

    table: Table
    label: str

    def load(self) -> Progress | None:
        if not self.table.has_label(self.label):
            return None
        fields = self.table.read().first().asDict()
        vectors = {
            name: np.array(value, np.float32)
            for name, value in fields.items()
            if isinstance(value, list)
        }
        return Progress(**fields | vectors)

    def save(self, progress: Progress) -> None:
        _save_row(
            self.table,
            "progress.parquet",
            {name: [value] for name, value in vars(progress).items()},
            self.label,
        )


def _save_row(table: Table, file_name: str, row: dict, label: str) -> None:
    content = io.BytesIO()
    pq.write_table(pa.table(row), content, use_dictionary=False)
    table.replace_with_file(file_name, content.getvalue(), label)
