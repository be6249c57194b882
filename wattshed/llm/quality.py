"""Grades documents with an ordinal cumulative-link model over hashed text features.

One weight vector gives a text its score `s`, and ordered thresholds `t` turn that into the probabilities
`P(grade >= k) = sigmoid(s - t[k - 1])`. Their sum is the expected grade; one of them selects documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from wattshed.llm.arrays import (
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    chunk_texts,
    rebatch_by_text_size,
)
from wattshed.llm.inputs import prepare_texts, sanitize_text
from wattshed.llm.lasso import minimise
from wattshed.llm.staging import stage
from wattshed.operators.joins import top_n_per_key

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¿¡…"

# Cutting words to their first few letters joins inflected forms in any language, without a stemmer for it.
_STEM_LENGTH = 4

# Features that the solver starts with, and rows whose features are multiplied out at a time.
_INITIAL_FEATURE_COUNT = 512
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class QualityTrainingConfig:
    """How a model is fitted. At most `max_rows` rated documents, chosen by a hash of their id, are used.

    Every step uses all of those. Fitting ends when the mean loss has settled to within `tolerance`, and fails if
    that takes more than `max_steps`.
    """

    grades: int = 3
    max_rows: int = 20_000
    feature_bits: int = 20
    l1_penalty: float = 3e-6
    l2_penalty: float = 1e-7
    tolerance: float = 1e-6
    max_steps: int = 5000
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A sparse matrix: row `i` has `values` in the columns `slots`, both over `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_segment_ids(self.offsets),
            weights[self.slots] * self.values,
            len(self.offsets) - 1,
        )

    def column_sums(self, by_row: np.ndarray, columns: int) -> np.ndarray:
        """Each column's values, weighted by their rows."""
        return np.bincount(
            self.slots, np.repeat(by_row, np.diff(self.offsets)) * self.values, columns
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the hashed features, and the rising thresholds between consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseFeatures) -> np.ndarray:
        """A row per text with its probabilities of reaching the grades 1, 2 and so on."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """`doc_id` and `grade`: 0 for low quality, 1 for well-formed but toxic, 2 for neither, null if unknown."""
    return labels.selectExpr(
        "doc_id",
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 AND toxic IN (0, 1) THEN 2 - toxic END AS grade",
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> OrdinalModel:
    """Fit a model to the documents that `ratings` gives a `grade` from 0 to `training.grades - 1`.

    Other ratings, and those of unknown documents, are ignored. A document rated twice has its lowest grade, and
    rows that share an id count once. With nothing to learn from, the model gives every text the top grade.
    """
    known = ratings.filter(col("grade").between(0, training.grades - 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    graded = known.groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    sample = stage(
        graded.orderBy(xxhash64("doc_id", lit(training.seed))).limit(training.max_rows)
    )
    examples = (
        prepare_texts(docs)
        .join(broadcast(sample), "doc_id")
        .mapInArrow(
            lambda batches: _featurize_batches(batches, 1 << training.feature_bits),
            "doc_id long, grade int, slots array<int>, values array<float>",
        )
    )

    def fit(rows: pa.Table) -> pa.Table:
        model = _fit_ordinal_model(rows, training)
        used = np.flatnonzero(model.weights)
        return pa.table(
            {
                "slots": [used],
                "weights": [model.weights[used]],
                "thresholds": [model.thresholds],
            }
        )

    # One task fits the bounded sample, so that only the few weights that are not zero come back.
    whole_sample = top_n_per_key(
        examples, ["doc_id"], ["hash(slots, values)"]
    ).groupBy()
    fitted = whole_sample.applyInArrow(
        fit, "slots array<long>, weights array<float>, thresholds array<double>"
    )
    model = OrdinalModel(
        np.zeros(1 << training.feature_bits, np.float32),
        np.full(training.grades - 1, -np.inf),
    )
    for row in fitted.collect():
        model.weights[row.slots], model.thresholds[:] = row.weights, row.thresholds
    return model


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add, or replace, `expected_grade`, `tail_probability` and `kept`, without a shuffle.

    The tail probability is that of at least `min_grade`, by default the top one; a document is kept if it
    reaches `min_probability`. A null or blank text has grade 0. Long texts are read whole, and all rows and
    other columns pass through.
    """
    top = len(model.thresholds)
    wanted = top if min_grade is None else min_grade
    if not 1 <= wanted <= top:
        raise ValueError(f"min_grade must lie between 1 and {top}")
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @arrow_udf("struct<expected: double, tail: double>")
    def assess(texts: pa.Array) -> pa.Array:
        local = OrdinalModel(*shared.value)
        parts = (
            extract_text_features(texts[run], len(local.weights))
            for run in chunk_texts(texts)
        )
        tails = np.vstack(
            [local.tails(part) * (np.diff(part.offsets) > 0)[:, None] for part in parts]
        )
        return pa.StructArray.from_arrays(
            [tails.sum(axis=1), tails[:, wanted - 1]], ["expected", "tail"]
        )

    # Marked so, the function is not copied into a filter on its result, which would run it twice.
    assessed = docs.withColumn(
        "expected_grade", assess.asNondeterministic()(sanitize_text())
    )
    expected = col("expected_grade")["expected"]
    tail = col("expected_grade")["tail"]
    return assessed.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail,
            "kept": tail >= min_probability,
        }
    )


def extract_text_features(texts: pa.Array, slot_count: int) -> SparseFeatures:
    """Each word counts three times: by its bare lower-case form, by the stem that is cut from it, and by its shape.

    The shape is its case, its closing punctuation and whether it repeats the word before. A feature's value is
    the square root of its share of the words, so that texts of any length have the same norm.
    """
    words = split_words(texts)
    coded = words.values.dictionary_encode()
    spellings = coded.dictionary
    codes = coded.indices.to_numpy()
    owners = offsets_to_segment_ids(words.offsets)
    bare = pc.utf8_lower(pc.utf8_trim(spellings, _PUNCTUATION))
    forms = hash_strings(bare)
    stems = hash_strings(pc.utf8_slice_codeunits(bare, 0, _STEM_LENGTH))
    last = pc.utf8_slice_codeunits(spellings, -1)
    shapes = hash_strings(pc.if_else(pc.utf8_is_alnum(last), "", last))
    for trait in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_digit):
        shapes = combine_hashes(shapes, trait(spellings).to_numpy(zero_copy_only=False))
    repeats = (np.diff(codes, prepend=-1) == 0) & (np.diff(owners, prepend=-1) == 0)

    hashes = np.stack(
        [forms[codes], stems[codes], combine_hashes(shapes[codes], repeats)]
    )
    cells, counts = np.unique(
        owners * slot_count + (hashes % slot_count).view(np.int64), return_counts=True
    )
    rows, slots = np.divmod(cells, slot_count)
    values = np.sqrt(counts / np.diff(words.offsets)[rows])
    return SparseFeatures(
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        slots.astype(np.int32),
        values.astype(np.float32),
    )


def nll_loss(scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray) -> float:
    """The summed negative log-likelihood of the grades."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[grades], edges[grades + 1]
    return (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(-np.expm1(lower - upper))
    ).sum()


def nll_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The gradient of the summed negative log-likelihood in each score, and in each threshold."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[grades], edges[grades + 1]
    below = _sigmoid(lower - scores)
    above = _sigmoid(scores - upper)
    squeeze = 1 / np.expm1(upper - lower)
    by_edge = np.bincount(grades, below + squeeze, len(edges)) - np.bincount(
        grades + 1, above + squeeze, len(edges)
    )
    return above - below, by_edge[1:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], slot_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        offsets, *columns = extract_text_features(batch["text"], slot_count)
        slots, values = (
            pa.ListArray.from_arrays(offsets, column) for column in columns
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "slots": slots,
                "values": values,
            }
        )


def _feature_relevance(
    parts: list[SparseFeatures], grades: np.ndarray, training: QualityTrainingConfig
) -> np.ndarray:
    """For each feature, from 0 to 1: how far its documents lean to one side of some threshold, if they are many."""
    present = [part._replace(values=np.float32(1)) for part in parts]
    sides = (grades <= grade for grade in range(training.grades - 1))
    leanings = [
        np.abs(_column_sums(present, side - side.mean(), training)) for side in sides
    ]
    return np.maximum.reduce(leanings) / (
        _column_sums(present, np.ones(len(grades)), training) + 3
    )


def _column_sums(
    parts: list[SparseFeatures], by_row: np.ndarray, training: QualityTrainingConfig
) -> np.ndarray:
    rows = np.split(
        by_row, lengths_to_offsets([len(part.offsets) - 1 for part in parts])[1:-1]
    )
    return sum(
        part.column_sums(own, 1 << training.feature_bits)
        for part, own in zip(parts, rows)
    )


def _select_features(parts: list[SparseFeatures], chosen: np.ndarray) -> SparseFeatures:
    """All rows as one matrix of just the `chosen` columns, which are numbered anew."""
    numbers = np.cumsum(chosen) - 1
    kept = [chosen[part.slots] for part in parts]
    lengths = np.concatenate(
        [
            np.diff(lengths_to_offsets(keep)[part.offsets])
            for part, keep in zip(parts, kept)
        ]
    )
    slots = np.concatenate(
        [numbers[part.slots[keep]] for part, keep in zip(parts, kept)]
    )
    return SparseFeatures(
        lengths_to_offsets(lengths),
        slots,
        np.concatenate([part.values[keep] for part, keep in zip(parts, kept)]),
    )


def _fit_ordinal_model(
    examples: pa.Table, training: QualityTrainingConfig
) -> OrdinalModel:
    """Minimise the mean loss plus an elastic net on each weight over its feature's relevance.

    As in the adaptive lasso, that makes a rare but telling word cheap and a common one dear. Most weights stay at
    zero, so the solver works on a set of features, which grows until no other one could lower the loss.
    """
    parts, grades = [], examples["grade"].to_numpy()
    for batch in examples.to_batches(_ROW_BATCH_SIZE):
        slots, values = (
            batch[name].flatten().to_numpy() for name in ("slots", "values")
        )
        parts.append(
            SparseFeatures(
                lengths_to_offsets(batch["slots"].value_lengths()), slots, values
            )
        )
    relevance = _feature_relevance(parts, grades, training)
    chosen = np.zeros(len(relevance), bool)
    weights = np.zeros(len(relevance))
    thresholds = np.arange(training.grades - 1.0)
    while True:
        features = _select_features(parts, chosen)
        start = OrdinalModel(weights[chosen], thresholds)
        weights[chosen], thresholds = _optimize_weights(
            features, grades, relevance[chosen], start, training
        )
        by_score, _ = nll_gradients(features.times(weights[chosen]), thresholds, grades)
        pull = np.abs(_column_sums(parts, by_score, training)) * relevance / len(grades)
        wanted = np.flatnonzero((pull > training.l1_penalty) & ~chosen)
        if not len(wanted):
            return OrdinalModel(weights.astype(np.float32), thresholds)
        chosen[
            wanted[
                np.argsort(-pull[wanted])[: max(_INITIAL_FEATURE_COUNT, chosen.sum())]
            ]
        ] = True


def _optimize_weights(
    features: SparseFeatures,
    grades: np.ndarray,
    relevance: np.ndarray,
    start: OrdinalModel,
    training: QualityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """The best weights of some features, and the thresholds.

    The solver sees each feature centred and scaled, which changes only how fast it gets there. The thresholds stay
    ordered because each is the one before plus the square of a free parameter.
    """
    rows, columns = len(grades), len(relevance)
    means = features.column_sums(np.full(rows, 1 / rows), columns)
    ridge = training.l2_penalty / relevance**2
    variances = (
        np.bincount(features.slots, features.values**2, columns) / rows - means**2
    )
    scales = np.sqrt(np.maximum(variances, 1e-9) + 100 * ridge)

    def model_at(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, (first, *gaps) = point[:columns] / scales, point[columns:]
        return weights, means @ weights + np.cumsum(
            [first, *(gap**2 + 1e-9 for gap in gaps)]
        )

    def smooth(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = model_at(point)
        scores = features.times(weights)
        by_score, by_threshold = nll_gradients(scores, thresholds, grades)
        by_weight = (
            features.column_sums(by_score, columns) + means * by_threshold.sum()
        ) / rows + ridge * weights
        by_gap = (
            np.cumsum(by_threshold[::-1])[::-1]
            * np.append(1, 2 * point[columns + 1 :])
            / rows
        )
        loss = nll_loss(scores, thresholds, grades) / rows + ridge @ weights**2 / 2
        return loss, np.append(by_weight / scales, by_gap)

    first = start.thresholds[0] - means @ start.weights
    gaps = np.sqrt(np.diff(start.thresholds))
    point = np.concatenate([start.weights * scales, [first], gaps])
    penalties = np.append(
        training.l1_penalty / relevance / scales, np.zeros(training.grades - 1)
    )
    with np.errstate(over="ignore"):
        return model_at(
            minimise(smooth, point, penalties, training.tolerance, training.max_steps)
        )
