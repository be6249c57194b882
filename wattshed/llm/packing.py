"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, sort_array, struct

from wattshed.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    rebatch_by_text_size,
)
from wattshed.llm.blobs import to_blobs
from wattshed.llm.inputs import prepare_texts
from wattshed.llm.tokenizing import WordEncoder

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

# At this shard size, best-fit packing wastes about 0.1% of sequence capacity on padding.
DOCUMENTS_PER_SHARD = 8192

# A task needs roughly this many documents to amortize warming up its word cache.
DOCUMENTS_PER_TASK = 50_000

_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split any that exceed `window` into full windows and a remainder.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and its `ids` as
    little-endian 32-bit integers. A null or empty text yields one piece containing only the EOS token. Rows with a
    null id are dropped, duplicate rows are chunked independently, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text("utf-8"))
    num_partitions = max(
        sc.defaultParallelism, math.ceil(texts.count() / DOCUMENTS_PER_TASK)
    )
    return texts.coalesce(num_partitions).mapInArrow(
        lambda batches: _tokenize_and_chunk(
            batches, tokenizer_broadcast.value, window, eos_id
        ),
        _PIECES_SCHEMA,
    )


def shard_count(docs: DataFrame) -> int:
    """Return the number of packing shards. It depends only on the corpus, so packing is identical on any cluster."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, shards: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`. Sequences are filled contiguously from offset 0.

    Pieces are hash-partitioned into shards by `doc_id` and `start`, so no single source or long document causes skew.
    Each shard runs as one task. Spark sorts it by descending `length`, breaking ties by id and start, and the rows
    are streamed through the packer. The task tracks only the open sequences' remaining capacities, regardless of
    what other columns the rows have.
    """
    shard_id = expr(f"int(pmod(xxhash64(doc_id, start), {shards}))")
    sharded_df = pieces.drop("sequence_id", "offset").repartitionById(shards, shard_id)
    sorted_df = sharded_df.sortWithinPartitions(desc("length"), "doc_id", "start")
    schema = sharded_df.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    return sorted_df.mapInArrow(lambda batches: _pack_shard(batches, window), schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents with `chunk_documents` and assign the pieces to sequences with `pack_pieces`."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_path, window, eos_id), shard_count(docs), window
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the `doc_ids` and `offsets` of its pieces, and its `ids`.

    The ids are padded to `window` unless the token count is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    padded_bytes = f"int({_ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {window}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({concatenated_ids}, {padded_bytes}, X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}') AS ids",
    )


class OpenSequences:
    """Partially filled sequences, indexed by a segment tree over their remaining capacities.

    Leaf `c` holds `c` if some sequence has exactly that capacity left and 0 otherwise. Each internal node holds
    the maximum of its children. Descending to the left child whenever the piece fits finds the best-fit sequence.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_capacity: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, or a new one, and return the sequence index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self._by_capacity[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_index = self._opened
            self._opened += 1
        if capacity > length:
            self._by_capacity[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._by_capacity[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, window: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer_json)
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_tokens // window))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_blobs(ids, lengths_to_offsets(lengths)),
            }
        )


def _pack_shard(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 32
    open_sequences = OpenSequences(window)
    for batch in batches:
        sequence_indices, offsets = np.array(
            [open_sequences.place(length) for length in batch["length"].to_pylist()]
        ).T
        packed_batch = batch.append_column(
            "sequence_id", pa.array(base_id + sequence_indices)
        )
        yield packed_batch.append_column("offset", pa.array(offsets))
