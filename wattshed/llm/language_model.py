"""Scores texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the longest context seen in training and the base-2 logarithm of its count. They are fitted
by expectation-maximisation on leave-one-out counts: each training document in turn is removed from the counts and
predicted from all the others. There is no n-gram pruning, document sampling or rounding of estimates.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from wattshed.llm.arrays import argsort_hashes, run_offsets, scatter_run_values
from wattshed.llm.blobs import compress, decompress
from wattshed.llm.inputs import sanitize_text
from wattshed.llm.ngram_counts import (
    Block,
    CountedCorpus,
    DocumentSpans,
    TrainingTotals,
    count_ngrams,
)
from wattshed.llm.staging import stage

log = logging.getLogger(__name__)

# Maximum bit length of a count, and therefore the number of buckets per context length.
COUNT_LEVELS = 64

# Fitting converges once every weight changes by less than TOLERANCE in a pass, and fails after MAX_PASSES.
TOLERANCE = 1e-4
MAX_PASSES = 100

# Lower bound on a weight's multiplicative update per pass, because the measured curvature is only valid locally.
_MIN_UPDATE_FACTOR = 1 / 16

# Small enough for a batch of token estimates to fit in the CPU cache.
_TOKEN_BATCH_SIZE = 16_384

_TOKEN_COUNTS_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>, elsewhere array<binary>, own array<binary>"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Score every document with a model trained on the documents where `held_out` is false or null.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased and one end token appended. Each output row has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the text's log10
    probability), `base_score` (the same under a unigram model with add-0.5 smoothing), and `token_score` (the score
    per token, for comparing texts of different lengths).

    A null or empty text consists of just the end token, and long texts are not truncated. With no training data,
    both scores are 0. Rows with a null id are dropped, duplicate rows each count, and other columns are ignored.
    """
    is_training = ~coalesce(held_out, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        is_training.alias("trains"),
    )
    corpus = count_ngrams(texts.filter("doc_id IS NOT NULL"), order)
    token_counts = compute_token_counts(corpus)
    totals = corpus.totals
    weights = fit_interpolation_weights(token_counts, totals, order)
    scored = token_counts.mapInArrow(
        lambda batches: (
            _score_block(row, totals, weights) for row in _iter_rows(batches)
        ),
        _SCORES_SCHEMA,
    )
    return scored.withColumn("token_score", expr("score / n_tokens"))


def compute_token_counts(corpus: CountedCorpus) -> DataFrame:
    """Return one row per block with the training counts of the n-grams ending at each token.

    Counts are split between the token's `own` document and all other documents (`elsewhere`).
    """
    return stage(corpus.map_blocks(_count_block_tokens, _TOKEN_COUNTS_SCHEMA))


def fit_interpolation_weights(
    token_counts: DataFrame, totals: TrainingTotals, order: int
) -> np.ndarray:
    """Fit the interpolation weights, returning one row per bucket for the uniform estimate and each order.

    Bucket `COUNT_LEVELS * n + b` holds tokens whose longest usable estimate has order `n` and whose context count
    has `b` bits. A bucket with no leave-one-out observations weights its usable estimates equally. Every pass sums
    the exact responsibilities of all training tokens.
    """
    is_usable = (
        np.arange(order + 1)
        <= np.arange(COUNT_LEVELS * (order + 1))[:, None] // COUNT_LEVELS
    )
    weights = is_usable / is_usable.sum(axis=1, keepdims=True)
    for iteration in range(1, MAX_PASSES + 1):
        partial_sums = token_counts.drop("own").mapInArrow(
            partial(_expectation_step, totals, weights), "cell long, moment double"
        )
        moments = np.zeros((*weights.shape, order + 1))
        for flat_index, moment in partial_sums.groupBy("cell").sum("moment").collect():
            moments.flat[flat_index] = moment
        previous_weights = weights
        weights = maximisation_step(weights, moments)
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            log.info("The interpolation weights settled after %d passes", iteration)
            return weights
    raise ArithmeticError(
        f"the interpolation weights have not settled after {MAX_PASSES} passes"
    )


def maximisation_step(weights: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Update each bucket's weights from the summed pairwise products of responsibilities under the current weights.

    The standard M-step makes the weights proportional to their summed responsibilities, here with a pseudocount of
    one each to keep them positive. That would need hundreds of passes over the corpus. The products also give the
    likelihood's curvature, so this step maximises the quadratic approximation instead. Both steps have the same
    fixed point.
    """
    responsibilities = moments.sum(axis=2)
    factors = np.ones_like(weights)
    smoothed_totals = (responsibilities + (weights > 0)).sum(axis=1, keepdims=True)
    for k in list(range(weights.shape[1])) * 300:
        curvature = moments[:, k, k]
        cross_terms = (moments[:, k] * factors).sum(axis=1) - curvature * factors[:, k]
        slope = (
            2 * responsibilities[:, k] - (smoothed_totals * weights)[:, k] - cross_terms
        )
        # Take the positive root of `curvature * x**2 - slope * x - 1` in the form that avoids catastrophic cancellation.
        stable_term = np.abs(slope) + np.sqrt(slope**2 + 4 * curvature) + 1e-100
        factors[:, k] = np.where(
            slope > 0, stable_term / (2 * curvature + 1e-100), 2 / stable_term
        ).clip(_MIN_UPDATE_FACTOR)
    return weights * factors / (weights * factors).sum(axis=1, keepdims=True)


def _count_block_tokens(block: Block, counts: list[np.ndarray]) -> pa.Table:
    doc_indices = np.repeat(
        np.arange(len(block.lengths), dtype=np.int32), block.lengths
    )
    is_training = np.repeat(block.trains, block.lengths)
    row = {"elsewhere": [], "own": []}
    for corpus_counts, keys in zip(counts, block.ngram_keys()):
        sort_order, keys = argsort_hashes(keys)
        doc_run_offsets = run_offsets(keys, doc_indices[sort_order])
        own_counts = (
            scatter_run_values(
                np.diff(doc_run_offsets).astype(np.int32), doc_run_offsets, sort_order
            )
            * is_training
        )
        row["elsewhere"].append(
            compress(
                scatter_run_values(corpus_counts, run_offsets(keys), sort_order)
                - own_counts
            )
        )
        row["own"].append(compress(own_counts))
    return pa.Table.from_pylist(
        [
            {"doc_ids": block.doc_ids, "trains": block.trains, "lengths": block.lengths}
            | row
        ]
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _decode_counts(row: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    return (decompress(blob).view(np.int64) for blob in row[column][0].as_py())


def _iter_estimates(
    block: DocumentSpans,
    ngram_counts: list[np.ndarray],
    totals: TrainingTotals,
    deleted: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the buckets and estimates for each batch of tokens, with one row per order and row 0 being uniform."""
    is_left_out = block.trains * deleted
    context_counts = [
        np.repeat(totals.tokens - is_left_out * block.lengths, block.lengths)
    ]
    context_counts += [
        block.previous(lower_order, totals.documents - is_left_out)
        for lower_order in ngram_counts[:-1]
    ]
    for start in range(0, len(ngram_counts[0]), _TOKEN_BATCH_SIZE):
        batch = slice(start, start + _TOKEN_BATCH_SIZE)
        buckets = np.zeros(len(ngram_counts[0][batch]), np.int64)
        estimates = np.full(
            (len(ngram_counts) + 1, len(buckets)), 1 / (totals.types + 1)
        )
        for n, (count, context_count) in enumerate(
            zip(ngram_counts, context_counts), 1
        ):
            np.divide(
                count[batch], np.maximum(context_count[batch], 1), out=estimates[n]
            )
            np.maximum(
                buckets,
                (COUNT_LEVELS * n + np.frexp(context_count[batch])[1])
                * (context_count[batch] > 0),
                out=buckets,
            )
        yield buckets, estimates


def _expectation_step(
    totals: TrainingTotals, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the moments for `maximisation_step` over a partition's training tokens, leaving out each one's document."""
    moments = np.zeros((*weights.shape, weights.shape[1]))
    for row in _iter_rows(batches):
        block = DocumentSpans(row)
        training_masks = np.split(
            np.repeat(block.trains, block.lengths),
            range(0, block.lengths.sum(), _TOKEN_BATCH_SIZE)[1:],
        )
        estimate_batches = _iter_estimates(
            block, list(_decode_counts(row, "elsewhere")), totals, deleted=True
        )
        for is_training, (buckets, estimates) in zip(training_masks, estimate_batches):
            estimates *= weights.T.take(buckets, axis=1)
            estimates *= is_training / estimates.sum(axis=0)
            for j, k in combinations_with_replacement(range(len(estimates)), 2):
                moments[:, j, k] += np.bincount(
                    buckets, estimates[j] * estimates[k], len(weights)
                )
    moments = np.maximum(moments, moments.transpose(0, 2, 1))
    yield pa.record_batch(
        {"cell": np.flatnonzero(moments), "moment": moments[moments > 0]}
    )


def _score_block(
    row: pa.RecordBatch, totals: TrainingTotals, weights: np.ndarray
) -> pa.RecordBatch:
    block = DocumentSpans(row)
    ngram_counts = list(
        map(np.add, _decode_counts(row, "elsewhere"), _decode_counts(row, "own"))
    )
    estimate_batches = _iter_estimates(block, ngram_counts, totals, deleted=False)
    unigram_counts = ngram_counts[0]
    interpolated_probs = [
        (estimates * weights.T.take(buckets, axis=1)).sum(axis=0)
        for buckets, estimates in estimate_batches
    ]
    baseline_probs = (unigram_counts + 0.5) / (totals.tokens + 0.5 * (totals.types + 1))
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                unigram_counts > 0, block.starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(block.starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(baseline_probs), block.starts),
            "score": np.add.reduceat(
                np.log10(np.concatenate(interpolated_probs)), block.starts
            ),
        }
    )
