"""Tests for lookups, upserts, salted joins and fuzzy name matching."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tests.support import rows
from wattshed.operators import joins
from wattshed.operators.fuzzy import best_dictionary_match


def test_map_codes_returns_null_keeps_name_or_raises_on_missing_code(frame):
    names_df = frame([("a",), ("b",)], "name string")
    lookup_df = frame([("a", "A1")], "name string, code string")
    assert rows(joins.map_codes(names_df, lookup_df)) == [("a", "A1"), ("b", None)]
    assert rows(joins.map_codes(names_df, lookup_df, "keep")) == [
        ("a", "A1"),
        ("b", "b"),
    ]
    with pytest.raises(SparkRuntimeException, match="No code for b"):
        joins.map_codes(names_df, lookup_df, "fail").collect()


def test_upsert_replaces_all_rows_per_key_and_replace_columns_nulls_unmatched_rows(
    frame,
):
    target_df = frame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    updates_df = frame([(1, "x"), (3, "y")], "k int, v string")
    assert rows(joins.upsert_rows(target_df, updates_df, ["k"])) == [
        (1, "x"),
        (2, "c"),
        (3, "y"),
    ]
    assert rows(joins.replace_columns(target_df, updates_df, ["k"], ["v"])) == [
        (1, "x"),
        (1, "x"),
        (2, None),
    ]


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(frame):
    left = [("hot" if n % 3 == 0 else f"k{n}", n) for n in range(600)] + [
        (None, -1),
        ("hot", 0),
    ]
    right = [("hot" if n % 3 == 0 else f"k{n}", n) for n in range(300)] + [(None, -1)]
    joined_df = joins.salted_join(
        frame(left, "k string, a int"),
        frame(right, "k string, b int"),
        "k",
        rows_per_salt=300,
    )
    actual = rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:3] for row in actual] == sorted(
        (k, a, b) for (k, a), (j, b) in product(left, right) if k and k == j
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
@pytest.mark.parametrize("items", [0, 2500])
def test_cross_join_result_is_independent_of_broadcast_threshold(
    frame, monkeypatch, items, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    zones_df = frame([("a",), ("b",)], "zone string")
    hours_df = frame([(n,) for n in range(items)], "n int")
    assert rows(joins.cross_join_items(zones_df, hours_df, "n")) == list(
        product("ab", range(items))
    )


def subsequence_score(a: str, b: str) -> int:
    a, b = (" ".join(sorted(name.upper().split())) for name in (a, b))
    previous = [0] * (len(b) + 1)
    for char_a in a:
        current = [0]
        for j, char_b in enumerate(b):
            current.append(
                previous[j] + 1
                if char_a == char_b
                else max(previous[j + 1], current[j])
            )
        previous = current
    return round(200 * previous[-1] / (len(a) + len(b))) if a and b else 0


@pytest.mark.parametrize("threshold", [100, 95, 85, 55])
def test_similarity_join_matches_brute_force_scoring(frame, threshold):
    rng = random.Random(threshold)

    def make_word() -> str:
        return "".join(rng.choices("ABCDE", k=rng.randint(1, 12)))

    def add_typos(name: str) -> str:
        letters = list(" ".join(rng.sample(name.split(), len(name.split()))))
        for _ in range(rng.randint(0, 3)):
            index = rng.randrange(len(letters) + 1)
            letters[index : index + rng.randint(0, 1)] = rng.choices(
                "ABCDE", k=rng.randint(0, 1)
            )
        return "".join(letters).lower()

    entries = sorted(
        {
            " ".join(["PUERTO"] * (n % 2) + [make_word() for _ in range(1 + n % 5)])
            for n in range(50)
        }
    )
    names = sorted({add_typos(entry) for entry in entries * 3})
    best_matches = {
        name: min((-subsequence_score(name, entry), entry) for entry in entries)
        for name in names
    }
    expected = [
        (name, entry, -score)
        for name, (score, entry) in best_matches.items()
        if -score >= threshold
    ]
    input_dfs = frame([(name,) for name in [*names, "?"]], "name string"), frame(
        zip([*entries, "-"]), "entry string"
    )
    assert expected
    assert rows(best_dictionary_match(*input_dfs, threshold)) == expected
