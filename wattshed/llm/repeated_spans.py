"""Removes repeated passages from a corpus by matching identical spans of consecutive sentences."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from wattshed.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rebatch_by_text_size,
)
from wattshed.llm.inputs import prepare_texts
from wattshed.llm.ranges import merge_ranges, replace_ranges
from wattshed.llm.skew import look_up
from wattshed.llm.staging import stage

# A sentence ends at a newline, full-width terminator, or terminator followed by whitespace. Trailing whitespace is included.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[.!?…])["')\]»”’]*\s+|(?<=[。！？\n])\s*)"""
)
_WORD = re.compile(r"(\S+)\s*")

# Thai, Lao, Myanmar, Khmer, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_CHAR = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)

_CLEANED_SCHEMA = "doc_id long, text string, n_removed_chars long, removed array<struct<start int, end int>>"
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class SpanRule:
    """Defines which spans of consecutive sentences are compared.

    A span qualifies if it has at least `sentences` sentences and `min_words` words (a few very short sentences
    can repeat by chance), or at least `enough_words` words regardless of sentence count. For each sentence, the
    shortest qualifying span starting there and the shortest ending there are compared. In scripts written
    without spaces, each character counts as a word.

    Sentences are compared and removed whole, regardless of length. For a corpus without punctuation, `clause_words`
    splits sentences into content-defined clauses of at most that many words, with boundaries that depend only on
    nearby words. Two texts then share a span wherever they share `enough_words + 4 * (clause_words - 1) + 1`
    consecutive words.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    clause_words: int | None = None


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each document's `doc_id` and `text`, removing every occurrence of a repeated span but the first.

    The first occurrence is the earliest one in the document with the smallest id. Spans are compared by their
    words, ignoring whitespace. `removed` lists the merged ranges that were deleted, as end-exclusive code point
    offsets into the original text, and `n_removed_chars` is their total length. All other characters are preserved.

    Null text becomes an empty string, and text shorter than a span is unchanged. Rows with a null id are dropped.
    Rows that share an id each produce an output row and are not deduplicated against each other. Other columns
    are ignored.
    """
    texts = prepare_texts(docs).withColumn("version", F.hash("text"))
    schema = "doc_id long, version int, span long, start int, end int, is_echo boolean"
    spans = stage(texts.mapInArrow(lambda batches: _hash_spans(batches, rule), schema))
    # Aggregate first to limit skew: even a span found in a third of the corpus shuffles only one row per task.
    agg_exprs = (
        expr("min(doc_id) AS first_doc"),
        expr("max(doc_id) AS last_doc"),
        expr("count(*) AS load"),
    )
    shared_spans = (
        spans.groupBy("span")
        .agg(*agg_exprs)
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    duplicates = look_up(
        spans, shared_spans, "span", xxhash64("doc_id", "start")
    ).filter("is_echo OR doc_id > first_doc")
    ranges_by_doc = stage(
        duplicates.groupBy("doc_id", "version").agg(
            expr("sort_array(collect_set(array(start, end))) AS cuts")
        )
    )
    return texts.join(ranges_by_doc, ["doc_id", "version"], "left").mapInArrow(
        _remove_ranges, _CLEANED_SCHEMA
    )


def sentence_bounds(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the last one."""
    bounds = [len(text) - len(text.lstrip())]
    bounds += [match.end() for match in _SENTENCE_END.finditer(text, bounds[0])]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def split_sentences(text: str, rule: SpanRule) -> Iterator[tuple[int, int, list[str]]]:
    """Yield `(start, end, words)` for each sentence, or for each clause if `rule.clause_words` is set."""
    for start, end in pairwise(sentence_bounds(text)):
        words = text[start:end].split()
        if rule.clause_words is None or len(words) <= rule.clause_words:
            yield start, end, words
        else:
            for clause_start, clause_end in pairwise(
                _clause_bounds(text, start, end, rule.clause_words)
            ):
                yield clause_start, clause_end, text[clause_start:clause_end].split()


def _clause_bounds(text: str, start: int, end: int, window_size: int) -> list[int]:
    """Find clause boundaries by winnowing (Schleimer et al., 2003): split after each window's minimum-hash word."""
    hashed_words = (
        (xxhash.xxh3_64_intdigest(word[1].encode()), word.end())
        for word in _WORD.finditer(text, start, end)
    )
    hashes, ends = np.fromiter(hashed_words, np.dtype((np.uint64, 2))).T
    min_indices = sliding_window_view(hashes, window_size).argmin(axis=1)
    return sorted(
        {start, *ends[min_indices + np.arange(len(min_indices))].tolist(), end}
    )


def _runs(
    word_counts: np.ndarray, doc_indices: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end sentence index of each span in a batch of documents, in text order."""
    word_offsets = lengths_to_offsets(word_counts)
    positions = np.arange(len(word_counts) + 1)
    min_bound, enough_bound = (
        np.searchsorted(word_offsets, word_offsets + n)
        for n in (rule.min_words, rule.enough_words)
    )
    ends = np.minimum(np.maximum(positions + rule.sentences, min_bound), enough_bound)
    min_bound, enough_bound = (
        np.searchsorted(word_offsets, word_offsets - n, "right") - 1
        for n in (rule.min_words, rule.enough_words)
    )
    starts = np.maximum(np.minimum(positions - rule.sentences, min_bound), enough_bound)
    span_starts = np.concatenate([positions, starts])
    span_ends = np.concatenate([ends, positions])
    in_bounds = (span_starts >= 0) & (span_ends < len(positions))
    span_starts, span_ends = np.divmod(
        np.unique(span_starts[in_bounds] * len(positions) + span_ends[in_bounds]),
        len(positions),
    )
    in_one_document = doc_indices[span_starts] == doc_indices[span_ends - 1]
    return span_starts[in_one_document], span_ends[in_one_document]


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per hashed span. `is_echo` flags spans that occur earlier in the same text."""
    for batch in rebatch_by_text_size(batches):
        starts = []
        ends = []
        hashes = []
        word_counts = []
        offsets = [0]
        for text in batch["text"].to_pylist():
            has_unspaced = not text.isascii() and _UNSPACED_SCRIPT_CHAR.search(text)
            for start, end, words in split_sentences(text, rule):
                starts.append(start)
                ends.append(end)
                hashes.append(xxhash.xxh3_64_intdigest(" ".join(words).encode()))
                word_counts.append(
                    max(
                        len(words),
                        (
                            len(_UNSPACED_SCRIPT_CHAR.findall(text, start, end))
                            if has_unspaced
                            else 0
                        ),
                    )
                )
            offsets.append(len(starts))
        sentence_hashes = np.array(hashes, np.uint64)
        doc_indices = offsets_to_segment_ids(np.array(offsets))
        span_starts, span_ends = _runs(
            np.array(word_counts, np.int64), doc_indices, rule
        )
        span_hashes = sentence_hashes[span_starts]
        for step in range(1, (span_ends - span_starts).max(initial=0)):
            active = np.flatnonzero(span_starts + step < span_ends)
            span_hashes[active] = combine_hashes(
                span_hashes[active], sentence_hashes[span_starts[active] + step]
            )
        is_repeat_in_doc = np.ones(len(span_hashes), bool)
        is_repeat_in_doc[
            np.unique(
                combine_hashes(span_hashes, doc_indices[span_starts].astype(np.uint64)),
                return_index=True,
            )[1]
        ] = False
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[span_starts]),
                "version": batch["version"].take(doc_indices[span_starts]),
                "span": span_hashes.view(np.int64),
                "start": np.array(starts, np.int32)[span_starts],
                "end": np.array(ends, np.int32)[span_ends - 1],
                "is_echo": is_repeat_in_doc,
            }
        )


def _remove_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        removed = [merge_ranges(ranges or ()) for ranges in batch["cuts"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(
                    map(replace_ranges, batch["text"].to_pylist(), removed), pa.string()
                ),
                "n_removed_chars": pa.array(
                    [sum(end - start for start, end in ranges) for ranges in removed],
                    pa.int64(),
                ),
                "removed": pa.array(removed, _RANGES_TYPE),
            }
        )
