"""Test the interpolated n-gram model against in-memory reference counts and by its held-out likelihood."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import rows
from wattshed.llm import ngram_counts, queries
from wattshed.llm.language_model import (
    COUNT_LEVELS,
    fit_interpolation_weights,
    maximisation_step,
    score_documents,
    compute_token_counts,
)
from wattshed.llm.ngram_counts import count_ngrams


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class PlainCounts:
    def __init__(self, texts: list[str | None]):
        self.grams = Counter(
            gram[n:] for text in texts for gram in trigrams(text) for n in range(3)
        )
        self.contexts = Counter(
            gram[n:2] for text in texts for gram in trigrams(text) for n in range(3)
        )
        self.types = sum(len(gram) == 1 for gram in self.grams)

    def event(self, gram: tuple, excluded: "PlainCounts") -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / (self.types + 1)]
        for n, ngram in enumerate([gram[2:], gram[1:], gram], 1):
            if (
                context_count := self.contexts[ngram[:-1]]
                - excluded.contexts[ngram[:-1]]
            ):
                bucket = COUNT_LEVELS * n + context_count.bit_length()
                estimates.append(
                    (self.grams[ngram] - excluded.grams[ngram]) / context_count
                )
        return bucket, estimates

    def base(self, text: str | None) -> tuple:
        counts = [self.grams[gram[2:]] for gram in trigrams(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (self.types + 1)))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, pytest.approx(score)


def reference_em_weights(estimates: np.ndarray) -> np.ndarray:
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    delta = np.inf
    while delta > 1e-10:
        expected_counts = weights * ((1 / (estimates @ weights)) @ estimates) + 1
        weights, delta = (
            expected_counts / expected_counts.sum(),
            np.abs(expected_counts / expected_counts.sum() - weights).max(),
        )
    return weights


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which most words are determined by the previous two."""
    rng = random.Random(seed)
    states = [seed % 7, seed % 5]
    for _ in range(rng.randint(0, 120)):
        states.append(
            (3 * states[-2] + states[-1]) % 23
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"w{state}" for state in states)


def test_weights_and_scores_match_reference_across_blocks_and_ranges(
    corpus, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(ngram_counts, "RANGE_ENTRIES", 1500)
    texts = [generate_markov_text(n) for n in range(300)]
    train_texts = [text for n, text in enumerate(texts) if n % 5]
    docs = corpus(texts)
    counted_corpus = count_ngrams(docs.withColumn("trains", expr("doc_id % 5 > 0")), 3)
    weights = fit_interpolation_weights(
        compute_token_counts(counted_corpus), counted_corpus.totals, 3
    )
    reference = PlainCounts(train_texts)
    empty_counts = PlainCounts([])
    leave_one_out = defaultdict(list)
    for text, doc_counts in ((text, PlainCounts([text])) for text in train_texts):
        for bucket, estimates in (
            reference.event(gram, doc_counts) for gram in trigrams(text)
        ):
            leave_one_out[bucket].append(estimates)
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    for bucket, estimates in (
        (bucket, np.array(events)) for bucket, events in leave_one_out.items()
    ):
        expected_weights = reference_em_weights(estimates)
        np.testing.assert_allclose(
            weights[bucket, : len(expected_weights)], expected_weights, atol=1e-5
        )

    actual = rows(score_documents(docs.repartition(3), expr("doc_id % 5 = 0")))
    for text, row in zip(texts, actual, strict=True):
        events = (reference.event(gram, empty_counts) for gram in trigrams(text))
        score = sum(
            math.log10(weights[bucket, : len(estimates)] @ estimates)
            for bucket, estimates in events
        )
        assert row[2:] == (
            *reference.base(text),
            pytest.approx(score),
            pytest.approx(score / row[2]),
        )
    assert sum(row[6] for row in actual if row[1]) > 0.7 * sum(
        row[5] for row in actual if row[1]
    )


@pytest.mark.parametrize("fan_out, hops", [(4, 2), (3, 3)])
def test_multi_hop_routing_preserves_counts(corpus, monkeypatch, fan_out, hops):
    monkeypatch.setattr(ngram_counts, "RANGE_ENTRIES", 1500)
    monkeypatch.setattr(ngram_counts, "FAN_OUT", fan_out)
    texts = [generate_markov_text(n) for n in range(300)]
    assert ngram_counts.plan_routing(
        math.ceil(sum(len(trigrams(text)) for text in texts) / 1500)
    ) == (hops, fan_out)
    counted_corpus = count_ngrams(
        corpus(texts).repartition(20).withColumn("trains", expr("doc_id % 5 > 0")), 2
    )

    def get_per_token_counts(block, counts):
        inverse_indices = (
            np.unique(keys, return_inverse=True)[1] for keys in block.ngram_keys()
        )
        unigram_counts, bigram_counts = (
            totals[indices].astype(np.int64)
            for totals, indices in zip(counts, inverse_indices)
        )
        return pa.table(
            {
                "doc_id": np.repeat(block.doc_ids, block.lengths),
                "words": unigram_counts,
                "pairs": bigram_counts,
            }
        )

    reference = PlainCounts([text for n, text in enumerate(texts) if n % 5])
    grams = ((n, gram) for n, text in enumerate(texts) for gram in trigrams(text))
    expected = sorted(
        (n, reference.grams[gram[2:]], reference.grams[gram[1:]]) for n, gram in grams
    )
    assert (
        rows(
            counted_corpus.map_blocks(
                get_per_token_counts, "doc_id long, words long, pairs long"
            )
        )
        == expected
    )
    assert counted_corpus.totals == (reference.contexts[()], reference.types, 240)


@pytest.mark.parametrize("ranges", [1, 10_000, 10_001, 30_000_000, 10**8 + 1])
def test_routing_covers_all_ranges_within_fan_out_limit(ranges):
    hops, fan_out = ngram_counts.plan_routing(ranges)
    assert fan_out <= ngram_counts.FAN_OUT and ranges <= fan_out**hops < 1.1 * ranges


def test_expectation_maximisation_recovers_known_mixture_weights():
    component_probs = np.array([[0.8, 0.1], [0.1, 0.1], [0.1, 0.8]])
    event_counts = 1e7 * component_probs @ [0.3, 0.7]
    weights = np.array([[0.5, 0.5]])
    for _ in range(4):
        responsibilities = component_probs * weights / (component_probs @ weights.T)
        weights = maximisation_step(
            weights, (responsibilities.T * event_counts @ responsibilities)[None]
        )
    np.testing.assert_allclose(weights, [[0.3, 0.7]], atol=1e-4)


def test_handles_nulls_duplicates_long_texts_and_extra_columns(corpus, cluttered):
    docs = [
        (0, None),
        (1, ""),
        (2, "A a\xa0b É é"),
        (2, "A a\xa0b É é"),
        (3, "x y " * 200_000),
        (9, "a unseen"),
    ]
    actual = rows(
        score_documents(
            cluttered(corpus([*docs, (None, "lost")])),
            expr("if(doc_id = 9, true, NULL)"),
        )
    )
    reference = PlainCounts([text for _, text in docs[:-1]])
    assert [row[:6] for row in actual] == [
        (doc_id, doc_id == 9, *reference.base(text)) for doc_id, text in docs
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_handles_empty_training_set_and_empty_input(corpus):
    assert rows(score_documents(corpus(["a b"]), lit(True))) == [
        (0, True, 3, 0, 0, 0, 0, 0)
    ]
    assert rows(score_documents(corpus([]), lit(False))) == []


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    folds = [
        (doc["doc_id"], zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1, doc["text"])
        for doc in docs
    ]
    reference = PlainCounts([text for _, held_out, text in folds if not held_out])
    actual = rows(queries.language_model_scores(spark, data_dir))
    assert [row[:6] for row in actual] == [
        (doc_id, held_out, *reference.base(text)) for doc_id, held_out, text in folds
    ]
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0
