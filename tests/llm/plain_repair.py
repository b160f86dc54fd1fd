"""Naive reference implementation of conversation repair, used as a test oracle."""

import re
from itertools import pairwise, product

from isohyet.llm.edit_search import EditCosts

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = "user", "assistant"


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def detect_faults(rows: list[tuple]) -> str:
    faults, seen = "", set()
    for _, role, text in rows:
        last_char = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "." if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    return faults


def list_edit_candidates(
    role: str | None, text: str | None, fault: str, costs: EditCosts
) -> list[tuple]:
    """Return the candidate edits for one turn as (cost, audit code, output rows) tuples."""
    penalty = costs.truncated * (fault == "t")
    delete_edits = [(costs.delete, "D", ())]
    keep_edits = [
        (penalty, "K", ((role, text),)),
        *((penalty + costs.rerole, "R", ((r, text),)) for r in ROLES),
    ]
    return delete_edits if fault in "bd" else delete_edits + keep_edits


def list_insert_candidates(costs: EditCosts) -> list[tuple]:
    sequences = (
        roles
        for size in range(3)
        for roles in product(ROLES, repeat=size)
        if len(set(roles)) == size
    )
    return [
        (
            costs.insert * len(roles),
            "I" * len(roles),
            tuple((role, "") for role in roles),
        )
        for roles in sequences
    ]


def get_role_initials(rows) -> str:
    return "".join((row[-2] or " ")[0] for row in rows)


def find_best_repair(
    rows: list[tuple],
    faults: str,
    costs: EditCosts = EditCosts(),
    exhaustive: bool = False,
) -> tuple:
    """Return the lowest-cost valid edit script. Unless ``exhaustive``, prune to the best prefix per last role."""
    steps, scripts = [list_insert_candidates(costs)], [(0, "", ())]
    for (_, role, text), fault in zip(rows, faults):
        steps += [
            list_edit_candidates(role, text, fault, costs),
            list_insert_candidates(costs),
        ]
    for step_index, candidates in enumerate(steps):
        extended = (
            tuple(a + b for a, b in zip(script, edit))
            for script in scripts
            for edit in candidates
        )
        scripts = [
            script
            for script in extended
            if re.fullmatch("s?(ua)*u?", get_role_initials(script[2]))
        ]
        if step_index % 2 and not exhaustive:
            by_cost_desc = sorted(scripts, key=lambda script: script[:2], reverse=True)
            scripts = list(
                {
                    get_role_initials(script[2][-1:]): script for script in by_cost_desc
                }.values()
            )
    return min(
        (
            script
            for script in scripts
            if VALID_ROLE_PATTERN.fullmatch(get_role_initials(script[2]))
        ),
        key=lambda s: s[:2],
    )


def reference_report(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, tuple]:
    """Return the report row and repaired (role, text) rows for one conversation's (turn, role, text) rows."""
    rows = sort_rows(rows)
    faults = detect_faults(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(get_role_initials(rows))
    )
    cost, audit, repaired = find_best_repair(rows, faults, costs)
    return (
        n_missing_turns,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
    ), repaired
