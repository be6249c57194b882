"""Disaggregate hourly demand by sector by scoring counterfactual sector-share scenarios.

Input rows must have the model's features, plus the `mu` and `sigma` that convert its output to MWh. Each function
scores all its scenarios in one pass. Rows with a missing input get null outputs.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattshed.domain import SECTORS
from wattshed.functions.numbers import floor_zero
from wattshed.models.scoring import Scenario, Scorer, with_prediction

# Selects which outputs of a split are floored at 0.
Floor = Literal["all", "sectors", "none"]

# Avoids division by zero when every sector's prediction is 0.
_TINY_MWH = 1e-9

_BASELINE_DEMAND = "mu + sigma * shape.own"


def _build_share_scenarios(share: float) -> dict[str, Scenario]:
    return {"own": {}} | {sector: {f"share_{sector}": share} for sector in SECTORS}


def with_predicted_demand(df: DataFrame, model: Scorer) -> DataFrame:
    """Add the model's `prediction` and `predicted_mwh`, without flooring at 0."""
    return with_prediction(df, model).withColumn(
        "predicted_mwh", expr("mu + sigma * prediction")
    )


def split_by_removal(df: DataFrame, model: Scorer, floor: Floor = "all") -> DataFrame:
    """Add `total_mwh` and `mwh_<sector>`, the drop in total demand when that sector is removed.

    The other shares are not renormalised, so the sectors may not sum to the total. Reconstruction
    floors every demand at 0. Back-tests floor only the sectors, so that model errors are not masked.
    """
    demand_fn, sector_fn = {
        "all": (floor_zero, floor_zero),
        "sectors": (expr, floor_zero),
        "none": (expr, expr),
    }[floor]
    ablated_demand = {
        f"mwh_{s}": demand_fn(f"mu_without_{s} + sigma_without_{s} * shape.{s}")
        for s in SECTORS
    }
    return (
        model.score(df, _build_share_scenarios(0.0))
        .withColumns({"total_mwh": demand_fn(_BASELINE_DEMAND), **ablated_demand})
        .withColumns(
            {column: sector_fn(f"total_mwh - {column}") for column in ablated_demand}
        )
        .drop("shape")
    )


def split_by_pure_scenarios(df: DataFrame, model: Scorer) -> DataFrame:
    """Add `predicted_mwh` and allocate it in proportion to the demand predicted for each sector alone."""
    pure_scenarios = {
        sector: {f"share_{s}": float(s == sector) for s in SECTORS}
        for sector in SECTORS
    }
    pure_demand = {
        f"mwh_{sector}": floor_zero(f"mu + sigma * shape.{sector}")
        for sector in SECTORS
    }
    pure_total_expr = f"({' + '.join(pure_demand)} + {_TINY_MWH}D)"
    return (
        model.score(df, {"own": {}} | pure_scenarios)
        .withColumns({"predicted_mwh": expr(_BASELINE_DEMAND), **pure_demand})
        .withColumns(
            {
                column: expr(f"predicted_mwh * {column} / {pure_total_expr}")
                for column in pure_demand
            }
        )
        .drop("shape")
    )


def share_sensitivity(df: DataFrame, model: Scorer, share: float = 1.0) -> DataFrame:
    """Add `predicted_mwh` and `delta_<sector>`, the baseline minus the demand with that sector set to `share`."""
    scenario_demand = {
        f"delta_{sector}": floor_zero(f"mu + sigma * shape.{sector}")
        for sector in SECTORS
    }
    return (
        model.score(df, _build_share_scenarios(share))
        .withColumns({"predicted_mwh": expr(_BASELINE_DEMAND), **scenario_demand})
        .withColumns(
            {column: expr(f"predicted_mwh - {column}") for column in scenario_demand}
        )
        .drop("shape")
    )
