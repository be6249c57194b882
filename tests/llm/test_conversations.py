"""Test conversation repair against an exhaustive search over edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import physical_plan, rows
from wattshed.llm import conversations, queries
from wattshed.llm.conversations import repair_conversations, summarise_repairs
from wattshed.llm.role_alignment import CLOSED, START, EditCosts, RoleAligner
from wattshed.session import small_frame

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_min_cost_repair(
    kinds: str, costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the cost, audit string and role initials of the optimal repair.

    Uses uniform-cost search, storing the full audit string in each frontier entry.
    """
    frontier, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, position, roles = heapq.heappop(frontier)
        if not re.fullmatch("s?(ua)*u?", roles) or (position, roles[-1:]) in visited:
            continue
        visited.add((position, roles[-1:]))
        if position == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        transitions = [(costs.insert, "I", 0, role) for role in "ua"]
        for kind in kinds[position : position + 1]:
            transitions.append((costs.delete, "D", 1, ""))
            if kind != "x":
                penalty = costs.truncated * kind.isupper()
                transitions += [
                    (penalty, "K", 1, kind.lower()),
                    *((costs.rerole + penalty, "R", 1, role) for role in "ua"),
                ]
        for edit_cost, op, consumed, role in transitions:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + op, position + consumed, roles + role),
            )


def reference_summaries(records: list[tuple]) -> list[tuple]:
    grouped, summaries = defaultdict(list), []
    for conv_id, turn, role, text in records:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id in sorted(grouped.keys() - {None}):
        turns, defect_counts, kinds = (
            [row[2:] for row in sorted(grouped[conv_id])],
            Counter(),
            "",
        )
        for position, (role, text) in enumerate(turns):
            stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
            checks = [
                not stripped,
                (role, text) in turns[:position],
                not stripped.endswith((".", "!", "?")),
                True,
            ]
            defect = checks.index(True)
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            defect_counts[defect] += 1
            kinds += ("x", "x", initial.upper(), initial)[defect]
        turn_numbers = {
            turn for is_numbered, turn, *_ in grouped[conv_id] if is_numbered
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, initials = reference_min_cost_repair(kinds)
        remaining, lines = iter(turns), []
        for op in audit:
            role, text = ("", "") if op == "I" else next(remaining)
            if op != "D":
                assigned_role = "user" if initials[len(lines)] == "u" else "assistant"
                lines.append(f"{role if op == 'K' else assigned_role}:{text}")
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        summaries.append(
            (
                conv_id,
                gaps,
                defect_counts[0],
                defect_counts[1],
                defect_counts[2],
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
    return summaries


def generate_noisy_turns(lengths: list[int], seed: int) -> list[tuple]:
    rng, records = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 9
                + ["user", "system", "tool", "", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 7
                + [f"Line {turn}", "Yes!\t\x0b", "¿Qué?\xa0", " \x0c", "", None]
            )
            turn_number = rng.choice([turn] * 12 + [turn - 1, turn + 3, None])
            records += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    rng.shuffle(records)
    return records


def get_audit_string(aligner: RoleAligner, kinds: str, *boundary_states: int) -> str:
    return "".join(edit.letter for edit in aligner.edits(kinds, *boundary_states))


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    aligner = RoleAligner(EditCosts())
    for kinds in (
        "".join(kinds)
        for length in range(5)
        for kinds in product("suaoUAx", repeat=length)
    ):
        assert get_audit_string(aligner, kinds) == reference_min_cost_repair(kinds)[1]
    expected = {
        "": "",
        "s": "D",
        "u": "KI",
        "U": "D",
        "a": "IK",
        "uu": "KR",
        "uaa": "KKIK",
        "sxa": "KDIK",
    }
    assert {kinds: get_audit_string(aligner, kinds) for kinds in expected} == expected


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("suuaaoSUAOx", min_size=1, max_size=9), min_size=1, max_size=6),
    st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 6),
        st.integers(1, 3),
        st.integers(0, 2),
    ),
)
def test_blockwise_repair_matches_full_repair_for_any_costs(blocks, costs):
    aligner = RoleAligner(costs)
    states = aligner.boundaries(
        [aligner.summary(block) for block in blocks], START, CLOSED
    )
    blockwise_audit = "".join(
        get_audit_string(aligner, block, *bounds)
        for block, bounds in zip(blocks, pairwise(states))
    )
    assert (
        blockwise_audit
        == get_audit_string(aligner, "".join(blocks))
        == reference_min_cost_repair("".join(blocks), costs)[1]
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_each_edit_reports_its_defects(frame):
    """Changing the fourth turn's role and inserting at the end also costs 8, but KKDIKR sorts before KKDRKI."""
    turns = [
        (0, "system", "Be brief"),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Hey!"),
        (5, "user", "So?"),
    ]
    edits_df = repair_conversations(frame([(7, *turn) for turn in turns], TURNS_SCHEMA))
    assert rows(edits_df.drop("conv_id")) == [
        (0, "K", 0, "system", "Be brief", 1, "system", "truncated", False, 0),
        (1, "K", 1, "user", "Hi.", 0, "user", None, False, 0),
        (2, "D", 1, "user", "Hi.", 3, "user", "duplicate", True, 0),
        (3, "I", None, "assistant", "", 2, None, None, False, 0),
        (4, "K", 4, "user", "Hey!", 0, "user", None, True, 2),
        (5, "R", 5, "assistant", "So?", 2, "user", None, True, 0),
    ]
    plan = physical_plan(edits_df)
    assert plan.count("Exchange") == 1 and plan.count("ArrowEvalPython") == 1


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(frame, cluttered):
    long_text = "word " * 100_000
    records = generate_noisy_turns([1 + n % 9 for n in range(150)], seed=1)
    records += [
        (-1, turn, "user", long_text + suffix)
        for turn, suffix in enumerate(["a.", "b.", "a."])
    ]
    turns_df = cluttered(
        frame([*records, (None, 0, "user", "Lost.")], TURNS_SCHEMA)
    ).withColumn("part", lit("extra"))
    assert rows(
        summarise_repairs(repair_conversations(turns_df))
    ) == reference_summaries(records)
    assert rows(summarise_repairs(repair_conversations(frame([], TURNS_SCHEMA)))) == []


def test_skewed_conversations_are_spread_across_partitions_and_match_reference(
    unaided, monkeypatch
):
    monkeypatch.setattr(conversations, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(conversations, "BLOCKS_PER_PART", 8)
    monkeypatch.setattr(conversations, "FAN_IN", 12)
    records = (
        generate_noisy_turns([700, 3, 40, 8], seed=2)
        + [(9, None, "user", "Again.")] * 500
    )
    edits_df = repair_conversations(small_frame(unaided, records, TURNS_SCHEMA))
    partition_counts = edits_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < len(records) / 4
    assert rows(summarise_repairs(edits_df)) == reference_summaries(records)


def test_repaired_sample_alternates_roles_and_matches_reference(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/conversations.parquet", columns=["conv_id", "turn", "role", "text"]
    )
    repaired = defaultdict(list)
    for conv_id, _, role, text in rows(queries.repaired_conversations(spark, data_dir)):
        repaired[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in reference_summaries(
        [tuple(row.values()) for row in table.to_pylist()]
    ):
        assert re.fullmatch(
            "(s?(ua)+)?", "".join(line[0] for line in repaired[conv_id])
        )
        assert (
            hashlib.sha256("\n".join(repaired[conv_id]).encode()).hexdigest() == digest
        )
