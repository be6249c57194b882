"""Finds the minimum-cost edits that make conversation roles alternate, in linear space (Hirschberg, 1975).

A valid conversation is either empty or an optional system turn followed by user/assistant exchanges, as accepted
by a four-state automaton. A segment of any number of turns is summarized by its transitions: the minimum-cost
path between each pair of states. The same search therefore works on single turns and on blocks of turns.

Cost ties are broken by the lexicographically smallest edit script, the sequence of edit letters (Delete, Insert,
Keep, Rerole). A transition's script ends with the letter for its last turn, so none is a prefix of another, and
comparing full scripts is equivalent to comparing the sequences of their transitions' ranks. The search therefore
only needs to store one rank per state instead of a full script.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import NamedTuple

STATES = START, PROMPTED, ASKED, ANSWERED = range(4)

# Terminal state, reached after the conversation ends.
CLOSED = -1

_TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
}
_TRANSITIONS[ASKED, "a"] = ANSWERED

# A turn's kind is its role's initial or `OTHER_ROLE`, uppercased if truncated. `MUST_DELETE` turns are always deleted.
OTHER_ROLE = "o"
MUST_DELETE = "x"
_END = "$"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but retaining a truncated turn adds `truncated`."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no edit may earn anything, and inserting must cost something"
            )


class Transition(NamedTuple):
    """The optimal path between two states across a segment. `order` ranks transitions with the same source."""

    source: int
    target: int
    cost: int
    order: str | int


class Edit(NamedTuple):
    """A single edit: its operation letter, the index of the affected turn, and the role it assigns, if any."""

    letter: str
    turn: int | None
    role: str | None


class RoleAligner:
    """Computes minimum-cost repairs for strings of turn kinds, given the edit costs."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves = {
            kind: self._moves_of(kind) for kind in (*"suaoSUAO", MUST_DELETE, _END)
        }

    def edits(
        self, kinds: str, entry_state: int = START, exit_state: int = CLOSED
    ) -> list[Edit]:
        """Return the optimal edits that take the given turns from `entry_state` to `exit_state`."""
        steps = [self._moves[kind] for kind in kinds + _END * (exit_state == CLOSED)]
        edits, turn_indices = [], iter(range(len(kinds)))
        for step, state_pair in zip(
            steps,
            pairwise(
                [*_optimal_state_path(steps, entry_state, exit_state), exit_state]
            ),
        ):
            state = state_pair[0]
            for letter in next(
                transition.order for transition in step if transition[:2] == state_pair
            ):
                role = _expected_role(state) if letter in "IR" else None
                edits.append(
                    Edit(letter, None if letter == "I" else next(turn_indices), role)
                )
                state = _TRANSITIONS[state, role[0]] if role else state
        return edits

    def summary(self, kinds: str) -> list[Transition]:
        """Return the optimal transitions across a segment with the given turn kinds."""
        return chain_moves([self._moves[kind] for kind in kinds])

    def boundaries(
        self,
        stretches: Sequence[Sequence[Transition]],
        entry_state: int,
        exit_state: int,
    ) -> list[int]:
        """Return the state on the optimal path before each consecutive segment and after the last one."""
        end_steps = [self._moves[_END]] * (exit_state == CLOSED)
        return [
            *_optimal_state_path([*stretches, *end_steps], entry_state, exit_state)[
                : len(stretches)
            ],
            exit_state,
        ]

    def _moves_of(self, kind: str) -> list[Transition]:
        """Build one turn's transitions: up to two insertions (more reach no new state), then the turn's own edit."""
        transitions = []
        for source in STATES:
            state = source
            for insertions in ("", "I", "II"):
                insert_cost = self._costs.insert * len(insertions)
                transitions += [
                    Transition(source, target, insert_cost + cost, insertions + edit)
                    for target, cost, edit in self._ways(state, kind)
                ]
                state = _TRANSITIONS[state, _expected_role(state)[0]]
        return list(
            {
                transition[:2]: transition
                for transition in sorted(transitions, reverse=True)
            }.values()
        )

    def _ways(self, state: int, kind: str) -> Iterable[tuple[int, int, str]]:
        if kind == _END:
            yield from [(CLOSED, 0, "")] * (state in (START, ANSWERED))
            return
        yield state, self._costs.delete, "D"
        if kind != MUST_DELETE:
            truncation_penalty = self._costs.truncated * kind.isupper()
            yield _TRANSITIONS[
                state, _expected_role(state)[0]
            ], self._costs.rerole + truncation_penalty, "R"
            if (state, kind.lower()) in _TRANSITIONS:
                yield _TRANSITIONS[state, kind.lower()], truncation_penalty, "K"


def chain_moves(stretches: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose the transitions of consecutive segments into those of a single segment."""
    return [
        Transition(source, target, *best)
        for source in STATES
        for target, best in _forward_costs(stretches, source).items()
    ]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _forward_costs(
    steps: Sequence[Sequence[Transition]], entry_state: int
) -> dict[int, tuple[int, int]]:
    """Map each state reachable after `steps` to its minimum cost and the rank of that path's edit script."""
    best = {entry_state: (0, 0)}
    for step in steps:
        candidates = {}
        for source, target, cost, order in step:
            if source in best:
                candidate = best[source][0] + cost, best[source][1], order
                if target not in candidates or candidate < candidates[target]:
                    candidates[target] = candidate
        ranked_states = sorted(candidates, key=lambda state: candidates[state][1:])
        best = {
            state: (candidates[state][0], rank)
            for rank, state in enumerate(ranked_states)
        }
    return best


def _backward_costs(
    steps: Sequence[Sequence[Transition]], exit_state: int
) -> dict[int, int]:
    """Map each state before `steps` to the minimum cost of reaching `exit_state` from it."""
    cost_to_exit = {exit_state: 0}
    for step in reversed(steps):
        candidates = (
            (source, cost + cost_to_exit[target])
            for source, target, cost, _ in step
            if target in cost_to_exit
        )
        cost_to_exit = dict(sorted(candidates, reverse=True))
    return cost_to_exit


def _optimal_state_path(
    steps: Sequence[Sequence[Transition]], entry_state: int, exit_state: int
) -> list[int]:
    """Return the state before each step: pick the midpoint from forward and backward costs, then recurse on each half."""
    if len(steps) <= 1:
        return [entry_state] * len(steps)
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    forward = _forward_costs(first_half, entry_state)
    backward = _backward_costs(second_half, exit_state)
    candidates = (
        (cost + backward[state], rank, state)
        for state, (cost, rank) in forward.items()
        if state in backward
    )
    *_, mid_state = min(candidates)
    return _optimal_state_path(
        first_half, entry_state, mid_state
    ) + _optimal_state_path(second_half, mid_state, exit_state)
