"""Tests for tokenization and sequence packing, using a linear best-fit search and round-trip checks."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import words
from tests.support import rows
from wattshed.llm import packing, queries, tokenizing
from wattshed.llm.tokenizing import WordEncoder

EDGE_CASE_STRINGS = [
    "J\u030c",
    "ΟΔΟΣ",
    "it's",
    "<|endoftext|>",
    "12",
    *"İ\u0301\xa0\x1c\x85 \n\x0b😀",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        text_token_ids.tolist() for text_token_ids in np.split(token_ids, offsets[1:-1])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=6)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_WORDS", 400)
    for seed in (1, 2, 1, 3):
        text = " ".join(words(300, seed))
        assert encode_texts(encoder, [text]) == [reference_token_ids(tokenizer, text)]


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = (
        Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    ).read_text("utf-8")
    texts = ["two  spaces\nand more ", ""]
    assert encode_texts(WordEncoder(tokenizer_json), texts) == [
        reference_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_tree_search_selects_best_fit_sequence(case):
    window, lengths = case
    sequences = packing.OpenSequences(window)
    used_tokens = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= window),
            default=0,
        )
        sequence_id, offset = sequences.place(length)
        assert offset == used_tokens[sequence_id] == best_fit_offset
        used_tokens[sequence_id] += length


def test_packs_longest_chunks_first(frame):
    chunks_df = frame(
        [(length, 0, length) for length in (2, 3, 4, 6, 7, 8)],
        "doc_id long, start long, length long",
    )
    placements = rows(
        packing.pack_pieces(chunks_df, shards=1, window=10),
        "sequence_id",
        "offset",
        "length",
    )
    assert placements == [
        (0, 0, 8),
        (0, 8, 2),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 6),
        (2, 6, 4),
    ]


def test_edge_case_documents_round_trip_through_sequences(
    corpus, cluttered, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 30)
    texts = [None, "", " ", "a " * 99, "a " * 100, " ".join(words(30_000, 0))]
    texts += [" ".join(words(n, n)) for n in range(70)]
    docs_df = cluttered(corpus([*texts, (None, "lost")]))
    packed_df = packing.pack_documents(
        docs_df, packing.default_tokenizer_path(), window=100
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, window=100, pad_id=7).collect()
    }
    restored_tokens = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in rows(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        restored_tokens[doc_id] += np.frombuffer(sequences[sequence_id].ids, "<u4")[
            offset : offset + length
        ].tolist()
    assert restored_tokens == {
        n: [*reference_token_ids(tokenizer, text), packing.EOS_TOKEN_ID]
        for n, text in enumerate(texts)
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding
    assert rows(
        packing.pack_documents(
            docs_df.repartition(3), packing.default_tokenizer_path(), 100
        )
    ) == rows(packed_df)


def test_packs_duplicate_rows_separately_and_handles_empty_table(corpus):
    packed_df = packing.pack_documents(
        corpus([(1, "a"), (1, "a")]), packing.default_tokenizer_path()
    )
    assert rows(packed_df, "sequence_id", "offset") == [(0, 0), (0, 2)]
    assert (
        rows(packing.pack_documents(corpus([]), packing.default_tokenizer_path())) == []
    )


def test_sample_data_packing_plan_is_complete_contiguous_and_near_optimal(
    spark, data_dir, tokenizer
):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array(
            [*reference_token_ids(tokenizer, doc["text"]), 2], "<u4"
        )
        for doc in docs
    }
    plan_df = queries.packing_plan(spark, data_dir)
    assert rows(plan_df.drop("sequence_id", "offset")) == sorted(
        (
            doc_id,
            start,
            len(chunk := token_ids[start : start + 4096]),
            zlib.crc32(chunk),
            len(token_ids),
        )
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    )
    used_tokens = defaultdict(int)
    for sequence_id, offset, length in rows(plan_df, "sequence_id", "offset", "length"):
        assert offset == used_tokens[sequence_id]
        used_tokens[sequence_id] += length
    assert (
        max(used_tokens.values()) <= 4096
        and len(used_tokens) <= sum(used_tokens.values()) / 4096 + 2
    )
