"""Validates chat transcripts and repairs them with the minimum-cost edits that make the roles alternate.

Turns are validated with window functions and grouped into blocks of bounded size. `role_alignment` repairs each block
from a string with one letter per turn, so no text is sent to Python. Nearly every conversation fits in one block.
Larger ones are split across tasks: each block is summarised by its state transitions, Hirschberg's algorithm over a
tree of those summaries resolves the state at every boundary, and the blocks are then repaired independently. Both
paths give the same result.
"""

import hashlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wattshed.llm.inputs import sanitize_text
from wattshed.llm.role_alignment import (
    CLOSED,
    MUST_DELETE,
    OTHER_ROLE,
    START,
    EditCosts,
    Transition,
    RoleAligner,
    chain_moves,
)
from wattshed.llm.skew import look_up
from wattshed.llm.staging import stage, stage_with_metrics

# Target block size. Each turn counts as 1 KiB plus its text, which also bounds the number of turns per block.
BLOCK_BYTES = 1 << 20
_TURN_WEIGHT_SQL = "(1024L + octet_length(text))"

# Approximate number of blocks per partition of a large conversation, and of summaries per tree node.
BLOCKS_PER_PART = 64
FAN_IN = 4096

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
_FULL_CONVERSATION_STATES = (f"{START} AS entry", f"{CLOSED} AS exit")

_EDITS_TYPE = pa.list_(
    pa.struct({"letter": pa.string(), "turn": pa.int32(), "role": pa.string()})
)
_MOVES_TYPE = pa.list_(pa.struct(dict.fromkeys(Transition._fields, pa.int64())))
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits that make each conversation's role initials match `(s?(ua)+)?`.

    `turns` has `conv_id`, `turn`, `role` and `text`. Each turn produces one row whose `edit` is K (keep), R (change
    role) or D (delete), and each inserted empty turn produces a row with I and a null `turn`. Ties between repairs
    are broken by the alphabetical order of their edit letters. Each row has its `cost`, its `role` and `text` after
    the edit, and a `position` that increases within the conversation. `get_repaired_turns` drops the deleted rows.

    Each row also has diagnostics: its `former_role`, whether that role was `illegal` after the previous one, the
    `gap` of missing turn numbers before it, and its first `fault`. A `blank` turn contains only whitespace and a
    `duplicate` repeats an earlier role and text; both are always deleted. A `truncated` turn does not end in `.`,
    `!` or `?`.

    Turns are ordered by number (nulls first), then by role and text, so a repeated row is a duplicate. A null role
    or text is treated as empty, and texts are compared in full. Rows with a null `conv_id` are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    text_columns = (sanitize_text(name).alias(name) for name in ("role", "text"))
    typed = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), *text_columns
    )
    rows = typed.where("conv_id IS NOT NULL")
    aligner = RoleAligner(costs)
    sizes = rows.groupBy("conv_id").agg(
        expr(f"sum({_TURN_WEIGHT_SQL}) AS load"), expr("true AS is_large")
    )
    large_convs, metrics = stage_with_metrics(
        sizes.where(f"load > {BLOCK_BYTES}"), total="sum(load)", largest="max(load)"
    )
    if not metrics["total"]:
        return _apply_edits(_build_single_blocks(rows), aligner, costs)

    partition_bytes = BLOCK_BYTES * BLOCKS_PER_PART
    flagged = look_up(
        rows,
        large_convs,
        "conv_id",
        xxhash64("turn", "text", spark_partition_id()),
        partition_bytes,
    )
    partitioned = _split_large_conversations(
        flagged.where("is_large").drop("is_large"),
        math.ceil(metrics["total"] / partition_bytes),
    )
    blocks = stage(_build_blocks(partitioned, ["conv_id", "part"]))

    @arrow_udf(from_arrow_type(_MOVES_TYPE))
    def summarise_blocks(kinds: pa.Array) -> pa.Array:
        return pa.array(map(aligner.summary, kinds.to_pylist()), _MOVES_TYPE)

    summaries = blocks.select(
        "conv_id", "place", summarise_blocks("kinds").alias("moves")
    )
    with_states = blocks.join(
        _resolve_boundary_states(
            summaries, BLOCK_BYTES * FAN_IN, metrics["largest"], aligner
        ),
        ["conv_id", "place"],
    )
    return _apply_edits(
        _build_single_blocks(flagged.where("is_large IS NULL")).unionByName(
            with_states
        ),
        aligner,
        costs,
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return `conv_id`, `position`, `role` and `text` for every turn of the repaired conversations."""
    return edits.where("edit != 'D'").select("conv_id", "position", "role", "text")


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """Return one row per conversation with totals for `gaps`, each fault, `illegal` role transitions and `cost`.

    `audit` concatenates the edit letters, and `repaired_sha256` is the digest of the remaining turns as `role:text`
    lines. The digest cannot be merged from partial results, so each conversation is streamed through a single task,
    which buffers only its audit string.
    """
    line = expr("IF(edit = 'D', NULL, CAST(concat(role, ':', text) AS binary)) AS line")
    rows = edits.select(
        "conv_id", "position", "edit", "fault", "illegal", "gap", "cost", line
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_summarise_batches, from_arrow_schema(_SUMMARY_SCHEMA))


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    """Build one block per conversation, for conversations small enough not to be split."""
    empty_context = [
        "false AS seen_before",
        "0L AS before",
        "string(NULL) AS last_role",
        "bigint(NULL) AS last_turn",
    ]
    return _build_blocks(rows.selectExpr("*", *empty_context), ["conv_id"]).selectExpr(
        "*", *_FULL_CONVERSATION_STATES
    )


def _split_large_conversations(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition large conversations and add context from the preceding partitions to each row.

    The context is their total weight (`before`), their `last_role` and `last_turn`, and whether they contain the
    row's role and text (`seen_before`). Rows get a unique id first, so even identical rows can span partitions.
    """
    numbered, _ = stage_with_metrics(
        rows.withColumn("copy", monotonically_increasing_id()), gather=False
    )
    range_partitioned = numbered.repartitionByRange(
        num_partitions, "conv_id", "turn", "role", "text", "copy"
    ).drop("copy")
    partitioned, _ = stage_with_metrics(
        range_partitioned.selectExpr(
            "*", "spark_partition_id() AS part", "unhex(sha2(text, 256)) AS digest"
        ),
        gather=False,
    )
    content_keys = ["conv_id", "role", "digest", "part"]
    first_partition = "min(part) OVER (PARTITION BY conv_id, role, digest)"
    duplicate_flags = (
        partitioned.select(*content_keys)
        .distinct()
        .selectExpr("*", f"part > {first_partition} AS seen_before")
    )
    window = "OVER (PARTITION BY conv_id ORDER BY part)"
    context = (
        partitioned.groupBy("conv_id", "part")
        .agg(
            expr(f"sum({_TURN_WEIGHT_SQL}) AS weight"),
            expr("max(struct(turn, role)) AS last"),
        )
        .selectExpr(
            "conv_id",
            "part",
            f"sum(weight) {window} - weight AS before",
            f"lag(last) {window} AS last",
        )
        .selectExpr(
            "conv_id",
            "part",
            "before",
            "last.role AS last_role",
            "last.turn AS last_turn",
        )
    )
    return partitioned.join(duplicate_flags, content_keys).join(
        context, ["conv_id", "part"]
    )


def _build_blocks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag faults within each `keys` group and collect the rows into blocks: `conv_id`, `place`, `turns`, `kinds`."""
    partition_by = ", ".join(keys)
    is_duplicate = f"seen_before OR row_number() OVER (PARTITION BY {partition_by}, role, text ORDER BY turn) > 1"
    window = f"PARTITION BY {partition_by} ORDER BY turn, role, text, repeats"
    fault = """CASE
        WHEN ending = '' THEN 'blank' WHEN repeats THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_initial = (
        f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}')"
    )
    kind = f"CASE WHEN fault IS NULL THEN {role_initial} WHEN fault = 'truncated' THEN upper({role_initial}) ELSE '{MUST_DELETE}' END"
    role_transition = (
        f"left(lag(role, 1, last_role) OVER ({window}), 1) || left(role, 1)"
    )
    flagged = (
        rows.repartition(*keys)
        .selectExpr(
            "*",
            f"{is_duplicate} AS repeats",
            f"right(trim(TRAILING {_WHITE_SPACE} FROM text), 1) AS ending",
        )
        .selectExpr(
            *keys,
            *("turn", "role", "text", f"{fault} AS fault"),
            f"coalesce({role_transition} NOT IN ('su', 'ua', 'au'), false) AS illegal",
            f"greatest(turn - lag(turn, 1, last_turn) OVER ({window}) - 1, 0) AS gap",
            f"before + sum({_TURN_WEIGHT_SQL}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {_TURN_WEIGHT_SQL} AS place",
        )
    )
    sorted_turns = f"sort_array(collect_list(struct(place, turn, role, text, fault, illegal, gap, {kind} AS kind))) AS turns"
    blocks = flagged.groupBy(*keys, expr(f"place div {BLOCK_BYTES}")).agg(
        expr(sorted_turns)
    )
    return blocks.selectExpr(
        "conv_id",
        "turns[0].place AS place",
        "turns",
        "array_join(turns.kind, '') AS kinds",
    )


def _decode_segment_moves(column: pa.Array) -> Iterator[list[list[Transition]]]:
    return (
        [[Transition(**move) for move in moves] for moves in node.as_py()]
        for node in column
    )


def _resolve_boundary_states(
    nodes: DataFrame, span: int, largest: int, aligner: RoleAligner
) -> DataFrame:
    """Return the `entry` and `exit` state of each conversation segment, given its `place` and `moves`.

    Segments that start within the same `span` are grouped under one parent. The parent's boundary states come from
    the level above, or are fixed if it covers the whole conversation. A search over its children then gives theirs.
    """

    @arrow_udf(from_arrow_type(_MOVES_TYPE))
    def chain_child_moves(children: pa.Array) -> pa.Array:
        return pa.array(map(chain_moves, _decode_segment_moves(children)), _MOVES_TYPE)

    @arrow_udf("array<int>")
    def find_boundary_states(
        children: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        states = map(
            aligner.boundaries,
            _decode_segment_moves(children),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(states, pa.list_(pa.int32()))

    parents = nodes.groupBy("conv_id", expr(f"place div {span} AS parent")).agg(
        expr("min(place) AS place"),
        expr("sort_array(collect_list(struct(place, moves))) AS children"),
    )
    if span >= largest:
        parents = parents.selectExpr("*", *_FULL_CONVERSATION_STATES)
    else:
        parents = stage(parents)
        parent_summaries = parents.select(
            "conv_id", "place", chain_child_moves("children.moves").alias("moves")
        )
        parents = parents.join(
            _resolve_boundary_states(parent_summaries, span * FAN_IN, largest, aligner),
            ["conv_id", "place"],
        )
    child_states = "transform(children, (child, i) -> struct(child.place AS place, states[i] AS entry, states[i + 1] AS exit))"
    with_states = parents.withColumn(
        "states", find_boundary_states("children.moves", "entry", "exit")
    )
    return stage(with_states.selectExpr("conv_id", f"inline({child_states})"))


def _apply_edits(
    blocks: DataFrame, aligner: RoleAligner, costs: EditCosts
) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def align_roles(
        kinds: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Most conversations are short and share a few patterns, so align each distinct pattern only once.
        pattern_to_index: dict[tuple, int] = {}
        patterns = zip(
            kinds.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist()
        )
        indices = [
            pattern_to_index.setdefault(pattern, len(pattern_to_index))
            for pattern in patterns
        ]
        return pa.array(
            [aligner.edits(*pattern) for pattern in pattern_to_index], _EDITS_TYPE
        ).take(indices)

    edits_with_turns = "transform(edits, edit -> struct(edit.letter AS letter, edit.role AS role, get(turns, edit.turn) AS old))"
    edit_cost = f"map('K', 0L, 'R', {costs.rerole}, 'D', {costs.delete}, 'I', {costs.insert})[edit.letter]"
    return (
        blocks.withColumn("edits", align_roles("kinds", "entry", "exit"))
        .selectExpr(
            "conv_id", "place", f"posexplode({edits_with_turns}) AS (step, edit)"
        )
        .selectExpr(
            "conv_id",
            "place + step AS position",
            "edit.letter AS edit",
            "edit.old.turn AS turn",
            "coalesce(edit.role, edit.old.role) AS role",
            "coalesce(edit.old.text, '') AS text",
            f"{edit_cost} + IF(edit.letter != 'D' AND edit.old.fault = 'truncated', {costs.truncated}, 0) AS cost",
            "edit.old.role AS former_role",
            "edit.old.fault AS fault",
            "coalesce(edit.old.illegal, false) AS illegal",
            "coalesce(edit.old.gap, 0) AS gap",
        )
    )


def _summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    summaries = (
        _summarise_conversation(conv_id, edits)
        for conv_id, edits in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(summaries, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _SUMMARY_SCHEMA)


def _summarise_conversation(conv_id: int, edits: Iterable[tuple]) -> dict:
    counts = Counter()
    audit = io.StringIO()
    digest = hashlib.sha256()
    separator = b""
    for _, _, edit_code, fault, illegal, gap, cost, line in edits:
        audit.write(edit_code)
        for name, increment in (
            (fault, 1),
            ("illegal", illegal),
            ("gaps", gap),
            ("cost", cost),
        ):
            counts[name] += increment
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    totals = {name: counts[name] for name in _COUNT_COLUMNS}
    return {
        "conv_id": conv_id,
        **totals,
        "audit": audit.getvalue(),
        "repaired_sha256": digest.hexdigest(),
    }
