"""Test license detection against brute-force rule matching with pairwise overlap resolution."""

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import physical_plan, rows
from wattshed.llm import queries
from wattshed.llm.licenses import Signature, detect_licenses, load_default_signatures

SIGNATURES = load_default_signatures()
BASELINE_KEYWORD_LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_detections(
    text: str | None, signatures: list[Signature]
) -> list[tuple]:
    normalized = " ".join(tokenize_words(text))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_index,
            rule.label,
            rule.priority,
        )
        for rule_index, rule in enumerate(signatures)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(a: tuple, b: tuple) -> bool:
        if a[4] != b[4]:
            return a[4] > b[4] and a[0] < b[1] and b[0] < a[1]
        return a[2] < b[2] if a[:2] == b[:2] else a[0] <= b[0] and b[1] <= a[1]

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def baseline_report(doc_id: int, text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = {
        i: BASELINE_KEYWORD_LABELS[ngram]
        for i in range(len(words))
        for n in (2, 3)
        if (ngram := tuple(words[i : i + n])) in BASELINE_KEYWORD_LABELS
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@settings(deadline=None, database=None, max_examples=1500, derandomize=True)
@given(st.data(), st.sampled_from(SIGNATURES))
def test_every_pattern_match_contains_a_signature_keyword(data, signature):
    matched = data.draw(st.from_regex(signature.pattern, fullmatch=True))
    assert set(signature.keywords) & set(matched.split(" "))


def test_most_specific_match_takes_precedence(corpus):
    expected_labels = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "GNU Affero General Public License": ["agpl"],
        "SPDX-License-Identifier: GPL-3.0-or-later OR BSD-3-Clause": [
            "bsd-3-clause",
            "gpl-3.0-or-later",
        ],
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
        "Tous droits réservés. Code: MIT License": ["mit", "proprietary"],
        "Er kam mit dem Zug, a general license to fish in public": [],
    }
    actual = rows(
        detect_licenses(corpus(list(expected_labels))), "doc_id", "labels", "score"
    )
    assert [row[1] for row in actual] == list(expected_labels.values())
    assert [row[2] for row in actual[-3:]] == pytest.approx([1, 1 / 3, 0])


def test_overlap_resolution_matches_brute_force_on_random_rules(corpus):
    rng = random.Random(3)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    signatures = [
        Signature(f"r{n}", rng.choice([1, 1, 2, 2, 3]), (p[0],), p)
        for n, p in enumerate(patterns)
    ]
    texts = [", ".join(rng.choices("aBcd", k=rng.randint(0, 30))) for _ in range(150)]
    actual = rows(detect_licenses(corpus(texts), signatures), "doc_id", "detections")
    assert actual == [
        (n, brute_force_detections(text, signatures)) for n, text in enumerate(texts)
    ]


def test_report_matches_reference_on_sample_and_edge_cases(
    spark, corpus, cluttered, data_dir, tmp_path
):
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        None,
        "",
        "...",
        "MIT_LICENSE\n(mit--License)",
        "MİT license, mit licenſe, K mit\xa0license ǅ 😀",
    ]
    texts += [
        "submit licenses émit license",
        "General\tPublic\x00License",
        "Apache License mit license " * 20_000,
    ]
    cluttered(corpus(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.license_report(spark, str(tmp_path))
    actual = rows(report_df)
    assert [row[:6] for row in actual] == [
        baseline_report(*doc) for doc in enumerate(texts)
    ]
    for text, row in zip(texts[:-1], actual):
        unsuppressed_labels = {
            detection[3]
            for detection in brute_force_detections(text, SIGNATURES)
            if not detection[5]
        }
        assert row[6] == ",".join(
            sorted((unsuppressed_labels | set(row[5].split(","))) - {""})
        )
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))


def test_deduplicates_rows_and_handles_empty_input(corpus):
    docs = corpus([(1, "mit license"), (1, "mit license"), (1, "other"), (None, None)])
    actual_df = detect_licenses(docs).selectExpr(
        "doc_id", "n_words", "size(detections)", "labels"
    )
    assert rows(actual_df) == [(None, 0, 0, []), (1, 1, 0, []), (1, 2, 1, ["mit"])]
    assert rows(detect_licenses(corpus([]))) == []
