"""Packs document pieces into sequences, using matching for large pieces and best-fit decreasing for the rest.

No sequence can hold three pieces longer than a third of the window, so packing those is a matching problem, and
pairing the longest piece with the longest partner that fits solves it exactly. The smaller pieces are then placed,
longest first, each into the smallest gap that fits.

Pieces of equal length are interchangeable, so the plan for the whole corpus is computed from its length histogram,
which has at most `window` entries. Each piece looks up its slot by its rank among pieces of the same length. The
result is the same as packing all pieces on a single machine, but each task only processes a bounded group of them.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, struct

from wattshed.llm.arrays import lengths_to_offsets
from wattshed.llm.packing import chunk_documents
from wattshed.llm.staging import stage
from wattshed.session import small_frame

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 0

# Target size of the salted groups used for ranking. Lengths are skewed: full windows or duplicates may make up
# a third of all pieces.
PIECES_PER_GROUP = 10_000


class SlotGroup(NamedTuple):
    """Slots for pieces of one `length`: `per_sequence` slots starting at `offset` in each of consecutive `sequences`."""

    length: int
    per_sequence: int
    offset: int
    first_sequence: int
    sequences: int


class _OpenSequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity (`room`)."""

    room: int
    first_sequence: int
    sequences: int


class PackingPlan:
    """Slot assignments (`seats`) and the total number of `sequences`, computed from a histogram of piece lengths.

    Sequences with the same layout are processed as a group, so run time and plan size depend only on the window.
    """

    def __init__(self, counts: Mapping[int, int], window: int):
        if invalid_lengths := [
            length for length in counts if length is None or not 0 < length <= window
        ]:
            raise ValueError(
                f"a piece of {invalid_lengths[0]} tokens does not fit a window of {window}"
            )
        self.seats: list[SlotGroup] = []
        self.sequences = 0
        self._window = window
        self._gaps: list[_OpenSequenceGroup] = []
        self._match(
            {length: count for length, count in counts.items() if 3 * length > window}
        )
        for length in sorted(
            (length for length in counts if 3 * length <= window), reverse=True
        ):
            self._best_fit(length, counts[length])

    def _match(self, remaining: dict[int, int]) -> None:
        lengths = sorted(remaining)
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (remaining[longest] == 1)
            num_fitting = bisect_right(
                lengths, self._window - longest, hi=num_candidates
            )
            matched_lengths = (
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            gaps = self._open(
                min(
                    remaining[length] // matched_lengths.count(length)
                    for length in matched_lengths
                )
            )
            for length in matched_lengths:
                gaps = self._seat(length, 1, gaps)
                remaining[length] -= gaps.sequences
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            self._leave(gaps)

    def _best_fit(self, length: int, remaining: int) -> None:
        """Place pieces of one length into the smallest gaps that fit.

        A gap that takes a piece is still the best fit for the next one, so it is filled before moving to another.
        """
        while remaining:
            best_idx = bisect_left(self._gaps, (length,))
            if best_idx < len(self._gaps):
                room, first_sequence, num_sequences = self._gaps.pop(best_idx)
            else:
                room, first_sequence, num_sequences = self._open(
                    max(1, remaining // (self._window // length))
                )
            per_sequence = min(remaining, room // length)
            num_filled = min(num_sequences, remaining // per_sequence)
            self._leave(
                self._seat(
                    length,
                    per_sequence,
                    _OpenSequenceGroup(room, first_sequence, num_filled),
                )
            )
            self._leave(
                _OpenSequenceGroup(
                    room, first_sequence + num_filled, num_sequences - num_filled
                )
            )
            remaining -= per_sequence * num_filled

    def _open(self, num_sequences: int) -> _OpenSequenceGroup:
        self.sequences += num_sequences
        return _OpenSequenceGroup(
            self._window, self.sequences - num_sequences, num_sequences
        )

    def _seat(
        self, length: int, per_sequence: int, gaps: _OpenSequenceGroup
    ) -> _OpenSequenceGroup:
        self.seats.append(
            SlotGroup(
                length,
                per_sequence,
                self._window - gaps.room,
                gaps.first_sequence,
                gaps.sequences,
            )
        )
        return gaps._replace(room=gaps.room - per_sequence * length)

    def _leave(self, gaps: _OpenSequenceGroup) -> None:
        if gaps.room and gaps.sequences:
            insort(self._gaps, gaps)


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add or replace each piece's zero-based `sequence_id` and its `offset`. Sequences are filled contiguously from 0.

    `pieces` must have `doc_id`, `start` and a `length` from 1 to `window`; any other length raises an error. Pieces
    of equal length are assigned by id and start, so the packing is deterministic across clusters and retries.
    Duplicate rows each get their own slot, other columns pass through, and empty input gives empty output.
    """
    staged_df = stage(
        pieces.drop("sequence_id", "offset").select(
            "length", struct("*").alias("piece")
        )
    )
    counts = dict(staged_df.groupBy("length").count().collect())
    slot_groups = np.array(sorted(PackingPlan(counts, window).seats), np.int64).reshape(
        -1, len(SlotGroup._fields)
    )

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def look_up_slot(ranks: pa.Array) -> pa.Array:
        plan = SlotGroup(*slot_groups.T)
        ranks = ranks.to_numpy()
        first_ranks = lengths_to_offsets(plan.per_sequence * plan.sequences)
        group_idx = np.searchsorted(first_ranks, ranks, "right") - 1
        sequence_idx, slot_idx = np.divmod(
            ranks - first_ranks[group_idx], plan.per_sequence[group_idx]
        )
        columns = [
            plan.first_sequence[group_idx] + sequence_idx,
            plan.offset[group_idx] + slot_idx * plan.length[group_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return (
        _rank_by_length(staged_df, counts)
        .withColumn("seat", look_up_slot("rank"))
        .select("piece.*", "seat.*")
    )


def pack_by_matching(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise documents, split only those that exceed the window, and assign the pieces and their `ids` to sequences.

    See `chunk_documents` for how null or empty texts, rows without an id and duplicate rows are handled.
    """
    return assign_pieces_to_sequences(
        chunk_documents(docs, tokenizer_path, window, end_id), window
    )


def _rank_by_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based global `rank` by ascending length, salting each length to avoid skewed window partitions."""
    lengths = sorted(counts)
    group_counts = (math.ceil(counts[length] / PIECES_PER_GROUP) for length in lengths)
    rank_offsets = accumulate((counts[length] for length in lengths), initial=0)
    layout_df = small_frame(
        pieces.sparkSession,
        zip(lengths, group_counts, rank_offsets),
        "length long, groups long, shorter long",
    )
    salted_df = pieces.join(broadcast(layout_df), "length").selectExpr(
        "*", "pmod(xxhash64(piece.doc_id, piece.start), groups) AS group"
    )
    group_offset_sql = (
        "sum(count) OVER (PARTITION BY length ORDER BY group) - count AS earlier"
    )
    offsets_df = stage(
        salted_df.groupBy("length", "group")
        .count()
        .selectExpr("length", "group", group_offset_sql)
    )
    local_rank_sql = "row_number() OVER (PARTITION BY length, group ORDER BY piece.doc_id, piece.start) - 1"
    return salted_df.join(offsets_df, ["length", "group"]).selectExpr(
        "piece", f"shorter + earlier + {local_rank_sql} AS rank"
    )
