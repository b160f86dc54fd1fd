"""Depth-first branch-and-bound search for the minimum-cost edits that make a conversation's roles alternate.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A search node is
the number of turns processed and the resulting state. An *audit* is a string with one initial per edit: Delete,
Insert, Keep or Rerole. Cost ties go to the lexicographically smallest audit.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# States, in order: no turns kept yet; only a system turn kept; last turn is the user's; last turn is the assistant's.
EMPTY, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)

# Single-character codes for a turn's first fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# Number of turns needed to complete a conversation, indexed by its final state.
_MISSING_TURNS = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (keeping is free), and the penalty for a truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Edits(NamedTuple):
    """An edit sequence with its cost and end state. Better sequences sort first."""

    cost: float
    audit: str
    state: int

    def then(self, other: "Edits") -> "Edits":
        return Edits(self.cost + other.cost, self.audit + other.audit, other.state)


IMPOSSIBLE = Edits(math.inf, "", EMPTY)


def closing_edits(costs: EditCosts) -> dict[int, Edits]:
    """Map each state to the inserts needed to complete the conversation."""
    return {
        state: Edits(missing * costs.insert, "I" * missing, state)
        for state, missing in enumerate(_MISSING_TURNS)
    }


def find_min_cost_edits(
    initials: str,
    faults: str,
    costs: EditCosts,
    start: int = EMPTY,
    end: int | None = None,
) -> Edits:
    """Return the optimal edits for turns with the given role ``initials`` and ``faults``, or ``IMPOSSIBLE``.

    By default the turns form a whole conversation. A segment begins in state ``start`` and must finish in state
    ``end``. The search stops only when no unexplored prefix can beat the incumbent, which guarantees optimality.
    """
    final_edits = closing_edits(costs) if end is None else {end: Edits(0, "", end)}
    options = {
        turn: [_candidate_edits(*turn, state, costs) for state in STATES]
        for turn in set(zip(initials, faults))
    }
    transitions = [options[turn] for turn in zip(initials, faults)]
    bounds = _suffix_bounds(transitions, final_edits)
    # No edit returns to the first two states, so a segment that must end in one of them cannot advance past it.
    max_state = end if end in (EMPTY, INSTRUCTED) else ANSWERED

    def make_node(index: int, prefix: Edits) -> tuple[float, str, int, Edits]:
        """Build a search node with its lower bound. In the EMPTY state, a system turn may still save one deletion."""
        max_saving = costs.delete if prefix.state == EMPTY else 0
        return (
            prefix.cost + bounds[index][prefix.state == ASKED] - max_saving,
            prefix.audit,
            index,
            prefix,
        )

    incumbent = IMPOSSIBLE
    best_prefixes: list[dict[int, Edits]] = [{} for _ in range(len(transitions) + 1)]
    stack = [make_node(0, Edits(0, "", start))]
    while stack:
        lower_bound, audit, index, prefix = stack.pop()
        if (lower_bound, audit) >= incumbent[:2] or prefix >= best_prefixes[index].get(
            prefix.state, IMPOSSIBLE
        ):
            continue
        best_prefixes[index][prefix.state] = prefix
        if index < len(transitions):
            children = (
                prefix.then(step)
                for step in transitions[index][prefix.state]
                if step.state <= max_state
            )
            stack += sorted(
                (make_node(index + 1, edits) for edits in children), reverse=True
            )
        elif prefix.state in final_edits:
            incumbent = min(incumbent, prefix.then(final_edits[prefix.state]))
    return incumbent


def _candidate_edits(
    initial: str, fault: str, state: int, costs: EditCosts
) -> list[Edits]:
    """Return the candidate edits for one turn. Only a single insert, directly before a retained turn, is ever useful."""
    candidates = [Edits(costs.delete, "D", state)]
    if fault in (BLANK, DUPLICATE):
        return candidates
    penalty = costs.truncated if fault == TRUNCATED else 0
    if state == EMPTY and initial == "s":
        candidates.append(Edits(penalty, "K", INSTRUCTED))
    for prefix in (
        Edits(penalty, "", state),
        Edits(penalty + costs.insert, "I", next_state(state)),
    ):
        cost, edit = (
            (0, "K")
            if initial == expected_role(prefix.state)[0]
            else (costs.rerole, "R")
        )
        candidates.append(prefix.then(Edits(cost, edit, next_state(prefix.state))))
    return candidates


def _suffix_bounds(
    transitions: Sequence[Sequence[list[Edits]]], final_edits: Mapping[int, Edits]
) -> list[list[float]]:
    """Return lower bounds on the remaining cost at each position, without and with an unanswered user turn.

    The bounds come from a relaxed problem in which roles only need to alternate and there are no system turns.
    """
    bounds = [[math.inf, math.inf]]
    for state, edits in final_edits.items():
        bounds[0][state == ASKED] = min(bounds[0][state == ASKED], edits.cost)
    for table in reversed(transitions):
        rest = bounds[-1]
        bounds.append(
            [
                min(step.cost + rest[step.state == ASKED] for step in table[state])
                for state in (ANSWERED, ASKED)
            ]
        )
    return bounds[::-1]


def expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def next_state(state: int) -> int:
    """Return the state after a turn with the expected role."""
    return ANSWERED if state == ASKED else ASKED


def join_parts(
    segments: Sequence[Sequence[Sequence[Edits]]], costs: EditCosts
) -> list[tuple[int, Edits]]:
    """Return each segment's start state and edits along the optimal path through a conversation.

    ``segments[i][state]`` holds the best edits from that state to each reachable state. Audits only need to be
    comparable within each list: none is a prefix of another, so the first segment that differs breaks a tie.
    """
    suffix_costs, choices = [edits.cost for edits in closing_edits(costs).values()], []
    for segment in reversed(segments):
        best = [
            min(
                row,
                key=lambda edits: (edits.cost + suffix_costs[edits.state], edits.audit),
            )
            for row in segment
        ]
        suffix_costs = [edits.cost + suffix_costs[edits.state] for edits in best]
        choices.append(best)
    state, path = EMPTY, []
    for best in reversed(choices):
        path.append((state, best[state]))
        state = best[state].state
    return path
