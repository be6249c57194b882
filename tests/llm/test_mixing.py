"""Tests for raking and document sampling, checked against iterative proportional fitting in NumPy."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import words
from tests.support import physical_plan, rows
from wattshed.llm import queries
from wattshed.llm.mixing import (
    Mixture,
    mix_documents,
    rake_probabilities,
    with_tokens_and_topic,
)

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGET_SHARES = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.7, None: 0.3},
    "topic": {0: 1, 1: 1},
}
TARGET_MIXTURE = Mixture(shares=TARGET_SHARES, token_fraction=0.2, tolerance=1e-5)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents with skewed, correlated source, language and topic distributions."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "if(id % 7 < 4 + int(source = 'web'), 'en', NULL) AS lang",
        "int(id % 11 < 4 + int(lang IS NULL)) AS topic",
        "1 + id % 13 AS n_tokens",
    )


def test_probabilities_match_iterative_proportional_fitting(skewed):
    categories = [
        [None if value is None else str(value) for value in shares]
        for shares in TARGET_SHARES.values()
    ]
    tokens, probabilities = np.zeros((2, 3, 2, 2))
    for cell, *metrics in (
        rake_probabilities(skewed, TARGET_MIXTURE)
        .select("cell", "tokens", "probability")
        .collect()
    ):
        index = tuple(levels.index(value) for levels, value in zip(categories, cell))
        tokens[index], probabilities[index] = metrics
    fitted = tokens.copy()
    for axis, shares in list(enumerate(TARGET_SHARES.values())) * 50:
        view = np.moveaxis(fitted, axis, -1)
        targets = np.array(list(shares.values()))
        view *= 0.2 * tokens.sum() * targets / targets.sum() / view.sum(axis=(0, 1))
    np.testing.assert_allclose(probabilities, fitted / tokens, rtol=1e-4)


def test_sample_meets_target_shares_when_a_cell_is_fully_sampled(skewed):
    high_budget_mixture = replace(TARGET_MIXTURE, token_fraction=0.37, tolerance=1e-4)
    mixed_pdf = (
        mix_documents(skewed, high_budget_mixture).toPandas().fillna({"lang": "-"})
    )
    assert mixed_pdf.probability.max() == 1
    for weight, tolerance in ((mixed_pdf.probability, 1e-3), (mixed_pdf.kept, 0.012)):
        doc_shares = weight * mixed_pdf.n_tokens / (0.37 * mixed_pdf.n_tokens.sum())
        actual = [
            share
            for dimension in TARGET_SHARES
            for share in doc_shares.groupby(mixed_pdf[dimension]).sum()
        ]
        assert actual == pytest.approx(
            [0.25, 0.25, 0.5, 0.3, 0.7, 0.5, 0.5], abs=tolerance
        )


def test_temperature_flattens_shares_and_unlisted_values_are_excluded(frame):
    docs_df = frame(
        [
            (0, "big", "en", 0, 900),
            (1, "small", "en", 0, 100),
            (2, "small", "xx", 0, 0),
        ],
        PROFILE_SCHEMA,
    )
    mixed_df = mix_documents(
        docs_df,
        Mixture(shares={"lang": {"en": 1}}, temperature=0.5, token_fraction=0.2),
    )
    assert [row[1] for row in rows(mixed_df, "doc_id", "probability")] == pytest.approx(
        [150 / 900, 50 / 100, 0]
    )


def test_scarce_source_reduces_sample_size_and_preserves_shares(frame):
    docs_df = frame(
        [(0, "web", "en", 0, 95_000), (1, "books", "en", 0, 5000)], PROFILE_SCHEMA
    )
    mixed_df = mix_documents(
        docs_df, Mixture(shares={"source": {"web": 1, "books": 1}}), with_shares=True
    )
    actual = rows(
        mixed_df, "probability", "source_target_share", "source_achieved_share"
    )
    assert actual == [pytest.approx((5 / 95, 0.5, 0.5)), pytest.approx((1, 0.5, 0.5))]
    with pytest.raises(ValueError, match="has no tokens"):
        rake_probabilities(docs_df, Mixture(shares={"source": {"web": 1, "code": 1}}))


def test_meets_shares_limited_by_a_small_cell_and_rejects_infeasible_shares(frame):
    """With books at 50% of the sample and German at 20%, the 100 tokens of English books must make up 30%."""
    cells = [
        (0, "web", "en", 0, 1000),
        (1, "books", "de", 0, 1000),
        (2, "books", "en", 0, 100),
    ]
    shares = {"source": {"web": 1, "books": 1}, "lang": {"en": 4, "de": 1}}
    mixture = Mixture(("source", "lang"), shares, token_fraction=0.18)
    raked_pdf = (
        rake_probabilities(frame(cells, PROFILE_SCHEMA), mixture)
        .selectExpr("tokens * probability AS sampled", "*")
        .toPandas()
    )
    assert 270 < raked_pdf.sampled.sum() < 335
    assert sorted(raked_pdf.sampled / raked_pdf.sampled.sum()) == pytest.approx(
        [0.2, 0.3, 0.5], abs=2e-3
    )
    with pytest.raises(ValueError, match="contradict"):
        rake_probabilities(frame(cells[:2], PROFILE_SCHEMA), mixture)


def test_raking_raises_when_not_converged(skewed):
    with pytest.raises(RuntimeError, match="not settled"):
        rake_probabilities(skewed, replace(TARGET_MIXTURE, max_sweeps=1))


def test_preserves_edge_case_rows_and_samples_duplicates_consistently(frame, cluttered):
    records = [(None,) * 5, (1, "a", None, 0, 0), (2, "b", "en", None, -5)]
    records += [(n, "a", "en", 1, 9) for n in range(3, 40)] * 2
    docs_df = cluttered(frame(records, PROFILE_SCHEMA))
    mixed_df = mix_documents(docs_df)
    assert rows(mixed_df.drop("probability", "kept")) == rows(
        docs_df.drop("probability", "kept")
    )
    assert (
        mixed_df.where("probability BETWEEN 0 AND 1")
        .select("doc_id", "kept")
        .distinct()
        .count()
        == 40
    )
    assert rows(mix_documents(frame([], PROFILE_SCHEMA))) == []


def test_adds_token_counts_and_topics(corpus):
    actual = rows(
        with_tokens_and_topic(
            corpus([None, "", "a b", "Electric ÉNERGIE", "énergie of electric"])
        )
    )
    assert [row[2] for row in actual] == [1, 1, 3, 3, 4]
    assert [row[3] for row in actual[:3]] == [None] * 3 and actual[3][3] == actual[4][
        3
    ] in range(8)


def test_recovers_synthetic_topics_and_does_not_truncate_long_text(corpus, cluttered):
    rng = random.Random(0)
    common_words = words(300, 9)
    texts = [
        " ".join(
            rng.choices(words(120, n % 3), k=150) + rng.choices(common_words, k=60)
        )
        for n in range(240)
    ]
    result_pdf = with_tokens_and_topic(
        cluttered(corpus([*texts, "of " * 300_000 + texts[1]])), topics=6
    ).toPandas()
    synthetic_pdf = result_pdf.query("doc_id < 240")
    long_doc = result_pdf.query("doc_id == 240").iloc[0]
    assert (synthetic_pdf.doc_id % 3).groupby(synthetic_pdf.topic).agg(
        lambda labels: labels.value_counts().max()
    ).sum() >= 236
    assert (long_doc.n_tokens, long_doc.topic) == (
        300_211,
        result_pdf.query("doc_id == 1").topic.item(),
    )


def test_sample_data_mixture_meets_token_budget_without_python_udfs(spark, data_dir):
    mixed_df = queries.balanced_mixture(spark, data_dir)
    mixed_pdf = mixed_df.toPandas()
    assert len(mixed_pdf) == queries.read_table(spark, data_dir, "documents").count()
    assert np.average(
        mixed_pdf.probability, weights=mixed_pdf.n_tokens
    ) == pytest.approx(Mixture().token_fraction, abs=0.01)
    for dimension in Mixture().dimensions:
        np.testing.assert_allclose(
            mixed_pdf[f"{dimension}_achieved_share"],
            mixed_pdf[f"{dimension}_target_share"],
            atol=0.01,
        )
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixed_df))
