"""Samples a corpus to meet target token shares for source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional fitting (raking)
then rescales the cells' sampling rates to each dimension's targets in turn. Only the DataFrame API is used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    expr,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    xxhash64,
)

from wattshed.llm.inputs import sanitize_text, quoted
from wattshed.llm.staging import stage, stage_with_metrics
from wattshed.llm.topics import with_topics

log = logging.getLogger(__name__)

# Raking has stalled when a sweep changes the expected tokens by less than this fraction of the largest target error.
_STALL_THRESHOLD = 0.1

# Multiplier applied to the token budget when saturated cells make the explicit shares infeasible.
_SHRINK_FACTOR = 0.9


@dataclass(frozen=True)
class Mixture:
    """Configuration for the size and composition of the sample.

    The sample holds `token_fraction` of the corpus. `shares` sets explicit relative weights for a dimension's values;
    unlisted values are excluded. Explicit shares are met to within `tolerance`, shrinking the sample if necessary.
    In other dimensions, a value's weight is its token count raised to the power `temperature`, which flattens the
    natural distribution, and its target is capped at its available tokens. Raking fails if it does not converge
    within `max_sweeps` passes over all dimensions.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    shares: Mapping[str, Mapping[object, float]] = field(default_factory=dict)
    temperature: float = 0.7
    token_fraction: float = 0.6
    tolerance: float = 1e-3
    max_sweeps: int = 200
    seed: int = 0


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add or replace `n_tokens` (the full text's word count plus one end token) and `topic` (see `with_topics`)."""
    counted_df = docs.withColumn(
        "n_tokens", regexp_count(sanitize_text(), lit(r"\S+")).cast("long") + 1
    )
    return with_topics(counted_df, topics, "lang" if "lang" in docs.columns else None)


def rake_probabilities(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each `cell` (its values as strings, in dimension order) with its `tokens` and sampling `probability`.

    `<dimension>_target_share` and `<dimension>_achieved_share` give the shares of the cell's value in each dimension.

    Documents are never oversampled, so probabilities are capped at 1 and the other cells compensate. If the cap makes
    the explicit shares infeasible, the temperature-based targets are dropped first, and then the budget is reduced.
    Raises an error if explicit shares contradict each other or refer to a value with no tokens.
    """
    cell_tokens = docs.groupBy(_cell_key(mixture).alias("cell")).agg(
        expr("sum(greatest(n_tokens, 0)) AS tokens")
    )
    cells, metrics = stage_with_metrics(cell_tokens, tokens="sum(tokens)")
    total_tokens = metrics["tokens"] or 0
    dims = list(range(len(mixture.dimensions)))
    explicit_dims = [dim for dim in dims if mixture.dimensions[dim] in mixture.shares]
    for dim, shares_df in [
        (dim, _compute_target_shares(cells, dim, mixture)) for dim in dims
    ]:
        cells = _with_dimension_value(cells, dim).join(shares_df, "value").drop("value")
    limit_exprs = {
        f"most_{dim}": f"min(try_divide(supply_{dim}, share_{dim}))"
        for dim in explicit_dims
    }
    limit_exprs |= {
        f"present_{dim}": _sum_over_values_sql(f"share_{dim}", dim)
        for dim in explicit_dims
    }
    cells, metrics = stage_with_metrics(
        cells.withColumn("rate", lit(float(mixture.token_fraction))), **limit_exprs
    )
    if total_tokens and any(
        metrics[f"present_{dim}"] < 1 - 1e-9 for dim in explicit_dims
    ):
        raise ValueError("a share is given to a value that has no tokens")
    budget = min(
        [
            total_tokens * mixture.token_fraction,
            *(metrics[f"most_{dim}"] or 0 for dim in explicit_dims),
        ]
    )

    # Each dimension's scale factor redistributes the shortfall of its saturated values to its other values.
    active_dims, scales = dims, dict.fromkeys(dims, 1.0)
    for sweep in range(1, mixture.max_sweeps + 1):
        targets = {
            f"target_{d}": expr(
                f"least(supply_{d}, share_{d} * {budget * scales[d]!r}D)"
            )
            for d in dims
        }
        cells = cells.withColumns({"before": least("rate", lit(1.0)), **targets})
        for dim in active_dims:
            cells = _rescale_rates(cells, dim)
        cells, metrics = stage_with_metrics(
            cells,
            moved="coalesce(sum(tokens * abs(least(rate, 1) - before)), 0)",
            missed=f"coalesce(max(greatest(0, 0{''.join(f', abs(yield_{d} - target_{d})' for d in explicit_dims)})), 0)",
            used_up="bool_or(rate >= 1 AND tokens > 0)",
            **{
                name: _sum_over_values_sql(name, dim)
                for dim, name in enumerate(targets)
            },
        )
        scales = {
            d: scales[d] * budget / metrics[f"target_{d}"] if budget else 1.0
            for d in dims
        }
        if metrics["missed"] <= mixture.tolerance * budget:
            if metrics["moved"] <= mixture.tolerance * total_tokens:
                log.info(
                    "Raking settled after %d sweeps with a budget of %.0f of %d tokens",
                    sweep,
                    budget,
                    total_tokens,
                )
                return _with_shares(cells, mixture, budget)
        elif metrics["moved"] <= _STALL_THRESHOLD * metrics["missed"]:
            if active_dims == explicit_dims and not metrics["used_up"]:
                raise ValueError(
                    "the given shares contradict each other in this corpus"
                )
            budget, active_dims = (
                budget * _SHRINK_FACTOR if active_dims == explicit_dims else budget
            ), explicit_dims
            log.warning(
                "The given shares are out of reach; raking only them, to %.0f tokens",
                budget,
            )
            cells = cells.withColumn("rate", least("rate", lit(1.0)))
    raise RuntimeError(f"raking has not settled after {mixture.max_sweeps} sweeps")


def mix_documents(
    docs: DataFrame, mixture: Mixture = Mixture(), with_shares: bool = False
) -> DataFrame:
    """Add or replace each document's calibrated sampling `probability` and `kept`, which flags sampled documents.

    `docs` must have `doc_id`, `n_tokens` and the dimension columns. `with_shares` also adds the target and achieved
    shares from `rake_probabilities`. Sampling uses a hash of the id, so it is deterministic across clusters and
    retries, and duplicate rows get the same result. Documents are kept or rejected whole, regardless of length.
    Null is treated as a regular dimension value or id, and null token counts have zero weight. All rows and other
    columns pass through.
    """
    cells = rake_probabilities(docs, mixture).drop("tokens")
    cells = stage(cells if with_shares else cells.select("cell", "probability")).alias(
        "cells"
    )
    cell_cols = [f"cells.{quoted(name)}" for name in cells.columns[1:]]
    doc_cols = [
        f"docs.{quoted(name)}" for name in docs.drop(*cells.columns[1:], "kept").columns
    ]
    joined_df = docs.alias("docs").join(
        cells, _cell_key(mixture, "docs.") == col("cells.cell"), "left"
    )
    uniform_hash = (
        shiftrightunsigned(xxhash64("docs.doc_id", lit(f"mixture {mixture.seed}")), 11)
        / 2**53
    )
    return joined_df.select(
        *doc_cols, *cell_cols, (uniform_hash < col("cells.probability")).alias("kept")
    )


def _cell_key(mixture: Mixture, qualifier: str = "") -> Column:
    return array(
        *(col(qualifier + quoted(name)).cast("string") for name in mixture.dimensions)
    )


def _sum_over_values_sql(col_name: str, dim: int) -> str:
    """Return SQL that sums a column once per dimension value, given that all cells of a value hold the same number."""
    return f"coalesce(sum({col_name} * try_divide(tokens, supply_{dim})), 0)"


def _with_dimension_value(cells: DataFrame, dim: int) -> DataFrame:
    """Add a dimension's `value`, wrapped in an array to make it a null-safe join key."""
    return cells.withColumn("value", F.slice("cell", dim + 1, 1))


def _compute_target_shares(cells: DataFrame, dim: int, mixture: Mixture) -> DataFrame:
    """Return the target share and available tokens for each value of a dimension."""
    explicit_shares = mixture.shares.get(mixture.dimensions[dim])
    if explicit_shares is None:
        weight = F.pow(F.sum("tokens"), mixture.temperature)
    else:
        entries = (
            (array(lit(value).cast("string")), lit(float(share)))
            for value, share in explicit_shares.items()
        )
        weight = coalesce(
            try_element_at(create_map(*chain.from_iterable(entries)), "value"), lit(0.0)
        )
    available_tokens = F.sum("tokens").alias(f"supply_{dim}")
    weights_df = (
        _with_dimension_value(cells, dim)
        .groupBy("value")
        .agg(weight.alias("weight"), available_tokens)
    )
    total_weight = (
        weights_df.select(F.sum("weight")).scalar()
        if explicit_shares is None
        else lit(float(sum(explicit_shares.values())))
    )
    return weights_df.withColumn(
        f"share_{dim}", coalesce(try_divide("weight", total_weight), lit(0.0))
    ).drop("weight")


def _with_expected_tokens(cells: DataFrame, dim: int, rates_df: DataFrame) -> DataFrame:
    """Add the expected sampled tokens for each cell's value of a dimension, using the rates in `rates_df`."""
    expected_tokens = expr(f"sum(tokens * least(rate, 1)) AS yield_{dim}")
    marginals_df = (
        _with_dimension_value(rates_df, dim).groupBy("value").agg(expected_tokens)
    )
    return (
        _with_dimension_value(cells.drop(f"yield_{dim}"), dim)
        .join(marginals_df, "value", "left")
        .drop("value")
    )


def _rescale_rates(cells: DataFrame, dim: int) -> DataFrame:
    """Scale the sampling rates for each value of a dimension by its ratio of target to expected tokens."""
    factor_sql = f"coalesce(try_divide(target_{dim}, yield_{dim}), sign(target_{dim}))"
    return _with_expected_tokens(cells, dim, cells).withColumn(
        "rate", expr(f"rate * {factor_sql}")
    )


def _with_shares(cells: DataFrame, mixture: Mixture, budget: float) -> DataFrame:
    sampled_tokens = cells.selectExpr("sum(tokens * least(rate, 1))").scalar()
    result_df = cells
    share_cols = []
    for dim, name in enumerate(mixture.dimensions):
        result_df = _with_expected_tokens(result_df, dim, cells)
        share_cols.append(
            try_divide(f"target_{dim}", lit(budget)).alias(f"{name}_target_share")
        )
        share_cols.append(
            try_divide(f"yield_{dim}", sampled_tokens).alias(f"{name}_achieved_share")
        )
    return result_df.select(
        "cell", "tokens", expr("least(rate, 1) AS probability"), *share_cols
    )
