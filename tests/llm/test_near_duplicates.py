"""Tests for near-duplicate detection, checked against brute-force Jaccard similarity of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import run_duckdb_query, reference_components, words
from tests.support import assert_same_rows, rows
from wattshed.llm import near_duplicates, queries, statements
from wattshed.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wattshed.llm.odd_sketch import Sketcher

STRICT_SKETCHER = Sketcher(threshold_percent=85)


def brute_force_groups(texts: list[str | None], threshold_percent: int) -> list[tuple]:
    tokenized = (
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    )
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in reference_components(range(len(shingle_sets)), edges).items()
    ]


def mutate_words(base_words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(base_words)), num_edits),
            words(num_edits, seed),
        )
    )
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(base_words)
    )


@pytest.mark.parametrize("shared", [800, 900, 970, 1000])
def test_sketch_popcount_estimates_high_similarities(shared):
    elements = np.random.default_rng(shared).integers(
        0, 1 << 64, (200, 1000), np.uint64
    )
    full_sketches, subset_sketches = (
        STRICT_SKETCHER.odd_sketches(STRICT_SKETCHER.minhashes(list(elements[:, :n])))
        for n in (1000, shared)
    )
    estimates = STRICT_SKETCHER.similarity(full_sketches, subset_sketches)
    assert (
        estimates.mean() == pytest.approx(shared / 1000, abs=0.006)
        and estimates.std() < 0.035
    )


def test_pairs_at_threshold_pass_lsh_banding_and_sketch_filter():
    elements = np.random.default_rng(0).integers(0, 1 << 64, (5000, 100), np.uint64)
    full_hashes, near_hashes, far_hashes = (
        STRICT_SKETCHER.minhashes(list(elements[:, :n])) for n in (100, 85, 45)
    )
    assert (
        (
            STRICT_SKETCHER.band_keys(full_hashes)
            == STRICT_SKETCHER.band_keys(near_hashes)
        )
        .any(axis=1)
        .all()
    )
    near_estimates, far_estimates = (
        STRICT_SKETCHER.similarity(
            STRICT_SKETCHER.odd_sketches(full_hashes),
            STRICT_SKETCHER.odd_sketches(other),
        )
        for other in (near_hashes, far_hashes)
    )
    assert near_estimates.min() >= STRICT_SKETCHER.min_estimate > far_estimates.max()


def test_groups_edge_case_texts_and_pairs_near_threshold(corpus, cluttered):
    first_words = words(104, 1)
    second_words = words(104, 2)
    long_words = words(120_000, 3)
    texts = [None, "", " \n\t", None, "One", "oNE\n", "É", "é", "a b", "b a"]
    texts += ["a b c d", "a b c d e", "x " * 9, "x " * 5]
    texts += [
        " ".join(tokens)
        for tokens in (
            first_words,
            first_words[:89],
            second_words,
            second_words[:88],
            long_words,
            long_words[:-900],
            long_words[:50_000],
        )
    ]
    actual = rows(near_duplicate_groups(cluttered(corpus(texts)), STRICT_SKETCHER))
    assert actual == brute_force_groups(texts, 85)
    assert [row[2] for row in actual[14:]] == [14, 14, 16, 17, 18, 18, 20]


def test_tiling_skewed_buckets_preserves_groups(corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 15)
    monkeypatch.setattr(near_duplicates, "TILE_LOAD", 25_000)
    base_words = words(130, 1)
    variant_words = words(130, 1)[:115] + words(15, 2)
    sliding_window_words = words(400, 3)
    texts = [mutate_words(base_words, 1 + n % 4, n) for n in range(150)] + [
        mutate_words(variant_words, n % 3, n) for n in range(60)
    ]
    texts += [
        " ".join(sliding_window_words[n : n + 150]) for n in range(0, 250, 10)
    ] + [" ".join(base_words)] * 100
    random.Random(0).shuffle(texts)
    expected = brute_force_groups(texts, 85)
    assert 20 < sum(row[3] for row in expected) < 120
    assert (
        rows(near_duplicate_groups(corpus(texts).repartition(5), STRICT_SKETCHER))
        == expected
    )


def test_deduplication_keeps_all_columns_and_one_row_per_group(corpus, cluttered):
    text = " ".join(words(60, 1))
    docs_df = cluttered(
        corpus(
            [
                (5, text),
                (2, text + " more"),
                (2, text + " more"),
                (None, "lost"),
                (7, None),
                (7, "b"),
            ]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id", "text"
    ) == [(2, text + " more"), (7, "b")]


def test_empty_table_has_no_groups(corpus):
    assert rows(near_duplicate_groups(corpus([]))) == []


def test_sample_data_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(
        data_dir, "documents", statements.NEAR_DUPLICATE_DOCUMENTS
    )
    assert_same_rows(queries.near_duplicate_documents(spark, data_dir), expected)
