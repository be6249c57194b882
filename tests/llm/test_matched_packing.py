"""Test the packing plan against a per-piece reference packer, and the packed sequences with a round trip."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.support import words
from tests.support import rows
from wattshed.llm import matched_packing, packing, queries
from wattshed.llm.matched_packing import (
    PackingPlan,
    pack_by_matching,
    assign_pieces_to_sequences,
)

PACKING_CASES = st.integers(1, 40).flatmap(
    lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
)


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(packing.default_tokenizer_path())


def ids_of(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def reference_sequence_lengths(lengths: list[int], window: int) -> list[int]:
    large = sorted(length for length in lengths if 3 * length > window)
    loads = []
    while large:
        longest = large.pop()
        partner = max(
            (length for length in large if longest + length <= window), default=0
        )
        if partner:
            large.remove(partner)
        loads.append(longest + partner)
    for length in sorted(
        (length for length in lengths if 3 * length <= window), reverse=True
    ):
        best_fit = max((load for load in loads if load + length <= window), default=0)
        if best_fit:
            loads.remove(best_fit)
        loads.append(best_fit + length)
    return sorted(loads)


def get_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sorted token counts per sequence from (sequence, offset, length) rows, asserting there are no gaps."""
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


def min_sequence_count(lengths: tuple[int, ...], window: int) -> int:
    """Return the minimum number of sequences by trying every pairing, assuming at most two pieces per sequence."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    without_partner = {
        rest[:n] + rest[n + 1 :]
        for n, other in enumerate(rest)
        if first + other <= window
    }
    return 1 + min(
        min_sequence_count(remaining, window) for remaining in {rest, *without_partner}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(PACKING_CASES, st.integers(1, 7))
def test_histogram_plan_matches_per_piece_packing(case, copies):
    window, lengths = case[0], case[1] * copies
    plan = PackingPlan(Counter(lengths), window)
    placements = [
        (
            slots.first_sequence + sequence,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan.seats
        for sequence in range(slots.sequences)
        for slot_index in range(slots.per_sequence)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, window
    ) and plan.sequences == len(get_sequence_lengths(placements))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(11, 30), max_size=8))
def test_large_pieces_use_minimum_number_of_sequences(lengths):
    assert PackingPlan(Counter(lengths), 30).sequences == min_sequence_count(
        tuple(lengths), 30
    )


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    counts = {length: 10**12 // (length + 200) for length in range(1, 2049)}
    plan = PackingPlan(counts, 2048)
    assert len(plan.seats) < 10 * 2048
    assert (
        plan.sequences
        < 1.0001 * sum(length * count for length, count in counts.items()) / 2048
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        PackingPlan({length: 1}, 10)


def test_skewed_piece_length_is_ranked_across_partitions(unaided, monkeypatch):
    monkeypatch.setattr(matched_packing, "PIECES_PER_GROUP", 40)
    pieces_df = unaided.range(4000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 2 = 0, 37, 1 + id % 97) AS length"
    )
    placements = (
        assign_pieces_to_sequences(pieces_df, window=100)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in placements).values()) < 1000
    expected = reference_sequence_lengths([row.length for row in placements], 100)
    assert (
        get_sequence_lengths(
            [(row.sequence_id, row.offset, row.length) for row in placements]
        )
        == expected
    )


def test_edge_case_documents_round_trip_through_sequences(corpus, cluttered):
    texts = [None, "", " ", "a " * 99, "a " * 100, " ".join(words(30_000, 0))]
    texts += [" ".join(words(n % 35, n)) for n in range(70)]
    docs = cluttered(corpus([*texts, (None, "lost")]))
    tokenizer_path = packing.default_tokenizer_path()
    packed_df = pack_by_matching(docs, tokenizer_path, window=100)
    sequences = dict(
        packing.assemble_sequences(packed_df, window=100)
        .select("sequence_id", "ids")
        .collect()
    )
    restored = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in rows(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert restored == dict(enumerate(map(ids_of, texts)))
    assert rows(
        pack_by_matching(docs.repartition(3), tokenizer_path, window=100)
    ) == rows(packed_df)


def test_duplicate_pieces_get_distinct_slots_and_keep_their_columns(frame, corpus):
    pieces_df = frame(
        [(None, 0, 4, "x")] * 2, "doc_id long, start long, length long, `piece` string"
    )
    pieces_df = pieces_df.withColumns(
        dict.fromkeys(("group", "rank", "offset", "seat", "a`b"), lit("x"))
    )
    placements_df = assign_pieces_to_sequences(pieces_df, window=10)
    assert rows(placements_df) == [
        (None, 0, 4, *"xxxxx", 0, offset) for offset in (0, 4)
    ]
    assert rows(pack_by_matching(corpus([]), packing.default_tokenizer_path())) == []


def test_sample_plan_covers_all_tokens_and_matches_per_piece_packing(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4") for doc in docs
    }
    plan_df = queries.matched_packing_plan(spark, data_dir)
    pieces = rows(plan_df.drop("sequence_id", "offset"))
    assert pieces == sorted(
        (
            doc_id,
            start // 2048,
            start,
            len(piece := token_ids[start : start + 2048]),
            zlib.crc32(piece),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
        for start in range(0, len(token_ids), 2048)
    )
    expected = reference_sequence_lengths([piece[3] for piece in pieces], 2048)
    assert (
        get_sequence_lengths(rows(plan_df, "sequence_id", "offset", "length"))
        == expected
    )
