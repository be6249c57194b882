"""Tests for the top-1 similarity join: correctness against brute force, and intermediate data volume."""

import random
from collections import Counter
from difflib import SequenceMatcher
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import rows
from tests.test_linkage import similarity as plain_score
from wattshed.operators import linkage, similarity
from wattshed.operators.alias_scores import ratio_upper_bounds

TEXTS = st.lists(
    st.text("ab ñ", min_size=1, max_size=12)
    | st.text("abc", min_size=60, max_size=150),
    min_size=1,
)
WORDS = [
    "andes",
    "andino",
    "rosa",
    "rosal",
    "norte",
    "sol",
    "valle",
    "calle",
    "x",
    "cordillera",
]


def names(count: int, seed: int) -> list[tuple]:
    """Generate (id, aliases, tokens) records with one or two aliases each.

    Tokens are the words longer than four characters. Most records also get a "*" token that is in no alias.
    """
    rng, records = random.Random(seed), []
    for index in range(count):
        words = rng.choices(WORDS, k=rng.choice([1, 2, 2, 3, 4, 20]))
        words += [rng.choice(WORDS) + rng.choice("aeo")] * rng.randint(0, 1)
        tokens = {word for word in words if len(word) > 4} | set(
            "*" * (rng.random() < 0.6)
        )
        records.append(
            (
                f"{index:04d}",
                sorted({" ".join(words), " ".join(words[1:])} - {""}),
                sorted(tokens),
            )
        )
    return records


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.floats(0, 1))
def test_ratio_never_exceeds_upper_bound(left, right, min_score):
    left_idx, right_idx = np.indices((len(left), len(right))).reshape(2, -1)
    bounds = ratio_upper_bounds(
        left, right, left_idx, right_idx, np.full(len(left_idx), min_score)
    )
    assert (
        bounds
        >= [SequenceMatcher(None, a, b, False).ratio() for a, b in product(left, right)]
    ).all()


def test_banded_partitioned_and_salted_join_equals_brute_force(frame, monkeypatch):
    monkeypatch.setattr(similarity, "CELL_ENTRIES", 4)
    monkeypatch.setattr(similarity, "CELL_PROBES", 30)
    monkeypatch.setattr(similarity, "_SLICE_ROWS", 50)
    records = names(90, seed=1)
    candidates = names(70, seed=2)
    expected = []
    for record, aliases, tokens in records:
        scored_pairs = [
            (-round(score, 9), candidate, a, b, rule)
            for candidate, candidate_aliases, candidate_tokens in candidates
            if set(tokens) & set(candidate_tokens)
            for a, b in product(aliases, candidate_aliases)
            for score, rule in [plain_score(a, b)]
        ]
        if scored_pairs and (best := min(scored_pairs))[0] < 0:
            expected.append((record, *best[1:4], pytest.approx(-best[0]), best[4]))
    schema = "string, aliases array<string>, tokens array<string>"
    actual = similarity.best_alias_match(
        frame(records, f"record {schema}"), frame(candidates, f"candidate {schema}")
    )
    assert rows(actual) == expected


def test_higher_min_score_probes_fewer_cells_and_cell_sizes_are_bounded(spark):
    base_df = spark.range(20_000).selectExpr(
        "IF(id >= 0, 'hot', '') AS key", "string(id) AS owner", "id"
    )
    entries = base_df.selectExpr("key", "owner", "repeat('x', 5 + id % 60) AS alias")
    min_score = "array(0D, 0.7D, 0.96D)[id % 3] AS floor"
    probes = base_df.filter("id < 3000").selectExpr(
        "key", "owner", "repeat('x', 20) AS alias", min_score
    )
    cell_counts = (
        similarity.assign_match_cells(probes, entries)
        .groupBy("cell", "floor")
        .count()
        .collect()
    )
    row_counts = Counter()
    for _, min_score, count in cell_counts:
        row_counts[min_score] += count
        assert count < 1.5 * (
            similarity.CELL_ENTRIES if min_score is None else similarity.CELL_PROBES
        )
    assert (
        row_counts[0.96] < row_counts[0.7] / 4 and row_counts[0.7] < row_counts[0] * 0.6
    )


def test_checkpointed_rows_scale_linearly_with_input_size(frame, monkeypatch):
    df_class = type(frame([], "x int"))
    row_counts = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(self, *args):
        row_counts.append((checkpointed := original_checkpoint(self, *args)).count())
        return checkpointed

    def count_checkpointed_rows(size: int) -> int:
        row_counts.clear()
        schools = [
            (name, aliases, [t for t in tokens if t != "*"])
            for name, aliases, tokens in names(size, seed=3)
        ]
        customers = [
            (*customer, index % 3 == 0) for index, customer in enumerate(schools[::-1])
        ]
        customer_columns = "customer_aliases array<string>, customer_tokens array<string>, educational boolean"
        matched = linkage.best_customer_matches(
            frame(schools, "norm string, aliases array<string>, tokens array<string>"),
            frame(customers, f"customer_key string, {customer_columns}"),
        )
        assert matched.filter(f"candidates >= {size // 3}").count() == size
        return sum(row_counts)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    assert count_checkpointed_rows(600) < 2.2 * count_checkpointed_rows(300)
