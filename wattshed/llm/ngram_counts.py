"""Compute exact corpus-wide n-gram counts and join them back to the tokens that use them.

Shuffling one row per token would cost many times the corpus size. Instead, documents are grouped into blocks of
about a million tokens, and each block requests each of its distinct n-grams once, in packed arrays range-partitioned
by the n-gram's 64-bit hash. Spark groups the requests by range to sum the counts, then groups the replies by block.
A frequent n-gram contributes only one entry per block, which avoids skew. Blocks are materialized first so that
requests and replies stay consistent when a task is retried.

The numbers of blocks and ranges both grow with the corpus, so all-to-all messaging would grow quadratically. Each
sender is therefore limited to `FAN_OUT` ranges. Beyond that, relays merge the requests of a group of senders for one
coarse range, forward them to finer ranges, and route the totals back. Relaying does not change the counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattshed.llm.arrays import (
    combine_hashes,
    columns_to_numpy,
    argsort_hashes,
    hash_words,
    lengths_to_offsets,
    run_offsets,
    scatter_run_values,
    rebatch_by_text_size,
)
from wattshed.llm.blobs import (
    compress,
    decompress,
    from_blobs,
    from_varints,
    to_blobs,
    to_varints,
)
from wattshed.llm.staging import stage_with_metrics
from wattshed.operators.joins import union_by_name

BLOCK_BYTES = 6 << 20

# Upper bound on the average number of requested n-grams per hash range.
RANGE_ENTRIES = 1_000_000

# Maximum number of ranges per sender. A relay shuffles its keys one more time, which is only worthwhile when
# messages would otherwise hold fewer than about a hundred keys.
FAN_OUT = 10_000

# Sentinel word hashes that mark the start and end of a document.
_START_TOKEN = np.uint64(1)
_END_TOKEN = np.uint64(2)

_BLOCKS_SCHEMA = (
    "block long, doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, tokens binary, "
    "n_tokens long, train_tokens long, train_docs long"
)
_REQUESTS_SCHEMA = "block long, range long, keys binary, counts binary"
_REPLIES_SCHEMA = "block long, n int, range long, counts binary, new_types long"


class TrainingTotals(NamedTuple):
    """Token, distinct token and document counts of the training split."""

    tokens: int
    types: int
    documents: int


class DocumentSpans:
    """Document boundaries within a flat token array, where each document ends with the end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        arrays = (
            row[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "trains", "lengths")
        )
        self.doc_ids, self.trains, self.lengths = arrays
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def previous(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


class Block(DocumentSpans):
    """A block of documents with their decoded token hashes."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        super().__init__(row)
        vocabulary = np.cumsum(decompress(row["vocabulary"][0].as_py()))
        self._words = vocabulary[decompress(row["tokens"][0].as_py()).view(np.int64)]

    def ngram_keys(self) -> Iterator[np.ndarray]:
        """Yield the hash keys of the n-grams ending at each token, for `n` = 1, 2, and so on."""
        keys = self._words
        while True:
            yield keys
            keys = combine_hashes(self.previous(keys, _START_TOKEN), self._words)


@dataclass(frozen=True)
class CountedCorpus:
    """Blocks of documents together with the training counts of their n-grams."""

    blocks: DataFrame
    replies: DataFrame
    totals: TrainingTotals

    def map_blocks(
        self, func: Callable[[Block, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and its distinct n-gram counts: one key-sorted array per `n`, ascending."""

        def apply_to_block(row: pa.Table, replies: pa.Table) -> pa.Table:
            replies = replies.sort_by("range")
            counts = [
                from_varints(replies.filter(pc.field("n") == n)["counts"])
                for n in np.unique(replies["n"])
            ]
            return func(Block(row), counts)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.replies.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )


def count_ngrams(texts: DataFrame, order: int) -> CountedCorpus:
    """Count all n-grams up to `order` in the training rows of `texts` (`doc_id`, `text`, `trains`)."""
    metric_exprs = {
        "all": "sum(n_tokens)",
        "tokens": "sum(train_tokens)",
        "documents": "sum(train_docs)",
    }
    blocks, metrics = stage_with_metrics(
        texts.mapInArrow(_build_blocks, _BLOCKS_SCHEMA), gather=False, **metric_exprs
    )
    num_ranges = math.ceil((metrics["all"] or 1) / RANGE_ENTRIES)
    # Process the n-gram orders sequentially so that only one set of requests is on disk at a time.
    replies, type_counts = zip(
        *(_look_up_counts(blocks, n, num_ranges) for n in range(1, order + 1))
    )
    return CountedCorpus(
        blocks,
        union_by_name(replies),
        TrainingTotals(
            metrics["tokens"] or 0, type_counts[0], metrics["documents"] or 0
        ),
    )


def _look_up_counts(
    blocks: DataFrame, n: int, num_ranges: int
) -> tuple[DataFrame, int]:
    """Return the replies for order `n` and the number of distinct n-grams in the training split."""
    num_hops, fan_out = plan_routing(num_ranges)
    requests = blocks.mapInArrow(
        lambda batches: _requests(batches, n, fan_out), _REQUESTS_SCHEMA
    )
    replies, metrics = stage_with_metrics(
        _resolve_requests(requests, n, fan_out, fan_out, num_hops - 1),
        types="sum(new_types)",
    )
    return replies, metrics["types"] or 0


def plan_routing(num_ranges: int) -> tuple[int, int]:
    """Return the minimum number of hops needed to reach `num_ranges` ranges, and the fan-out per sender."""
    num_hops = 1
    while FAN_OUT**num_hops < num_ranges:
        num_hops += 1
    return num_hops, math.ceil(num_ranges ** (1 / num_hops))


def _resolve_requests(
    requests: DataFrame, n: int, num_ranges: int, fan_out: int, relay_hops: int
) -> DataFrame:
    """Return replies to `requests`, routed through `relay_hops` levels of relays. Relays send requests as blocks."""
    if not relay_hops:
        return requests.groupBy("range").applyInArrow(
            lambda group: _build_replies(group, n), _REPLIES_SCHEMA
        )
    relays_per_range = fan_out**relay_hops
    relay_id = expr(
        f"range * {relays_per_range} + pmod(xxhash64(block), {relays_per_range})"
    )
    by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
    forwarded = by_relay.applyInArrow(
        lambda group: _forward_requests(group, num_ranges * fan_out), _REQUESTS_SCHEMA
    )
    replies = _resolve_requests(
        forwarded, n, num_ranges * fan_out, fan_out, relay_hops - 1
    )
    return by_relay.cogroup(replies.groupBy("block")).applyInArrow(
        _relay_replies, _REPLIES_SCHEMA
    )


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(rebatch_by_text_size(batches, BLOCK_BYTES)):
        hashes, offsets = hash_words(batch["text"])
        sort_order, sorted_hashes = argsort_hashes(
            np.insert(hashes, offsets[1:], _END_TOKEN)
        )
        runs = run_offsets(sorted_hashes)
        # Give frequent words small ids and keep ties in hash order, so that both arrays compress well.
        by_frequency = np.argsort(
            ~np.minimum(np.diff(runs), 0xFFFF).astype(np.uint16), kind="stable"
        )
        word_ids = np.empty(len(by_frequency), np.uint32)
        word_ids[by_frequency] = np.arange(len(by_frequency))
        vocabulary = sorted_hashes[runs[by_frequency]]
        tokens = scatter_run_values(word_ids, runs, sort_order)
        doc_ids, is_train = columns_to_numpy(batch, "doc_id", "trains")
        lengths = np.diff(offsets) + 1
        row = {
            "block": TaskContext.get().partitionId() << 32 | block_index,
            "doc_ids": doc_ids,
            "trains": is_train,
            "lengths": lengths,
            "vocabulary": compress(np.diff(vocabulary, prepend=np.uint64(0))),
            "tokens": compress(tokens),
            "n_tokens": len(tokens),
            "train_tokens": lengths[is_train].sum(),
            "train_docs": is_train.sum(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _requests(
    batches: Iterable[pa.RecordBatch], n: int, num_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-gram keys and their training counts, partitioned by hash range."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = Block(row)
        sort_order, keys = argsort_hashes(next(islice(block.ngram_keys(), n - 1, None)))
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(
            lengths_to_offsets(np.repeat(block.trains, block.lengths)[sort_order])[runs]
        )
        yield _partition_requests(row["block"][0], keys, counts, num_ranges)


def _partition_requests(
    sender_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Partition sorted distinct keys and their counts into one request per hash range."""
    range_ids = ((keys >> 32) * num_ranges >> 32).view(np.int64)
    range_offsets = run_offsets(range_ids)
    return pa.record_batch(
        {
            "block": pa.repeat(sender_id, len(range_offsets) - 1),
            "range": range_ids[range_offsets[:-1]],
            "keys": to_blobs(keys, range_offsets),
            "counts": to_varints(counts, range_offsets),
        }
    )


class _MergedRequests:
    """Requests from multiple senders for one hash range, merged by key."""

    def __init__(self, requests: pa.Table):
        keys, self._parts = from_blobs(requests["keys"], np.uint64)
        self._order, keys = argsort_hashes(keys)
        self._requests = requests
        self._runs = run_offsets(keys)
        self.keys = keys[self._runs[:-1]]

    def sums(self) -> np.ndarray:
        """Return the training count of each distinct key, summed over the senders."""
        return np.diff(
            lengths_to_offsets(from_varints(self._requests["counts"])[self._order])[
                self._runs
            ]
        )

    def replies(self, totals: np.ndarray, n: int, new_types: int) -> pa.Table:
        """Build one reply per sender with the totals for its keys. Only the first reply carries `new_types`."""
        num_senders = len(self._requests)
        return pa.table(
            {
                "block": self._requests["block"],
                "n": np.full(num_senders, n, np.int32),
                "range": self._requests["range"],
                "counts": to_varints(
                    scatter_run_values(totals, self._runs, self._order), self._parts
                ),
                "new_types": new_types * (np.arange(num_senders) == 0),
            }
        )


def _build_replies(requests: pa.Table, n: int) -> pa.Table:
    """Sum the counts in one hash range across all senders and build a reply for each sender."""
    merged = _MergedRequests(requests)
    totals = merged.sums()
    return merged.replies(totals, n, np.count_nonzero(totals))


def _forward_requests(requests: pa.Table, num_ranges: int) -> pa.Table:
    merged = _MergedRequests(requests)
    return pa.table(
        _partition_requests(
            requests["relay"][0], merged.keys, merged.sums(), num_ranges
        )
    )


def _relay_replies(requests: pa.Table, answers: pa.Table) -> pa.Table:
    totals = from_varints(answers.sort_by("range")["counts"])
    return _MergedRequests(requests).replies(
        totals, answers["n"][0].as_py(), pc.sum(answers["new_types"]).as_py()
    )
