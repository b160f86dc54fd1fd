"""Test edit search against brute force and repairs against a Python reference. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isohyet.llm.conversation_repair import repair_conversations
from isohyet.llm.edit_search import EditCosts, Edits, find_min_cost_edits
from isohyet.llm.frames import sha256_by_key
from isohyet.sources.workspace import session_settings
from tests.builders import make_df, collect_sorted_rows
from tests.llm.plain_repair import find_best_repair, reference_report

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def generate_conversation(rng: random.Random, n_rows: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [None, "", " \t\n", "Yes.", "Why? \x0b", "cut sho", "é。", "no break.\xa0"]
    turns = [None, *range(-2, n_rows + 2)]
    return [
        (
            rng.choice(turns),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.3 else f"Line {n}!",
        )
        for n in range(n_rows)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("...bdt")), max_size=4),
    st.just(EditCosts())
    | st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 9),
        st.integers(1, 4),
        st.integers(0, 3),
    ),
)
def test_edit_search_matches_brute_force(turns, costs):
    role_codes, faults = ("".join(turn[field] for turn in turns) for field in (0, 1))
    expected = find_best_repair(
        [(0, role_code, "") for role_code in role_codes], faults, costs, exhaustive=True
    )
    assert find_min_cost_edits(role_codes, faults, costs)[:2] == expected[:2]


@pytest.mark.parametrize("roles", ["ua", "suax"])
def test_bound_and_dominance_pruning_limit_search_steps(monkeypatch, roles):
    rng = random.Random(1)
    steps = []
    original_then = Edits.then
    role_codes, faults = (
        "".join(rng.choices(alphabet, k=300)) for alphabet in (roles, "......bdt")
    )
    monkeypatch.setattr(
        Edits,
        "then",
        lambda edits, other: steps.append(1) or original_then(edits, other),
    )
    actual = find_min_cost_edits(role_codes, faults, EditCosts())
    assert (
        actual[:2]
        == find_best_repair([(0, role_code, "") for role_code in role_codes], faults)[
            :2
        ]
    )
    assert len(steps) < 10 * len(role_codes)


@pytest.mark.parametrize(
    "segment_turns, costs",
    [(512, EditCosts()), (3, EditCosts()), (1, CHEAP_INSERT_COSTS)],
)
def test_repairs_match_reference_for_any_segment_size(spark, segment_turns, costs):
    rng = random.Random(segment_turns)
    conversations = {
        conv_id: generate_conversation(rng, rng.randint(1, 9))
        for conv_id in [None, *range(80)]
    }
    # Edge cases: a skewed conversation with a third of all rows, one with only duplicates, and one with very long text.
    conversations |= {
        7: generate_conversation(rng, 200),
        8: [(0, "user", "Hi.")] * 4,
        9: [(None, "user", "long " * 200_000)],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repaired = repair_conversations(
            make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))),
            costs,
            segment_turns,
        )
    expected = {
        conv_id: reference_report(conv_rows, costs)
        for conv_id, conv_rows in conversations.items()
    }
    assert collect_sorted_rows(repaired.report()) == [
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    ]
    expected_turns = [
        (conv_id, n, *turn)
        for conv_id, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    ]
    assert (
        collect_sorted_rows(repaired.turns(), "conv_id", "position", "role", "text")
        == expected_turns
    )
    assert repaired.segments.selectExpr("max(size(turn))").first()[0] <= min(
        segment_turns, 150
    )


def test_repair_applies_expected_edits_and_preserves_extra_columns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "And"),
    ]
    schema = f"{TURNS_SCHEMA}, segment string, given string, EDIT string"
    turns_df = make_df(
        spark,
        schema,
        [(1, 2 * n, *turn, f"s{n}", "g", "old") for n, turn in enumerate(turns)],
    )
    repaired = repair_conversations(turns_df)
    assert collect_sorted_rows(repaired.report()) == [(1, 4, 0, 1, 1, 3, 5, "KKDRD")]
    assert collect_sorted_rows(repaired.turns()) == [
        (1, 0, "system", "Be brief.", "s0", "g", "K", 0),
        (1, 2, "user", "Hi.", "s1", "g", "K", 1),
        (1, 6, "assistant", "Hello!", "s3", "g", "R", 2),
    ]


def test_empty_input_returns_empty_results(spark):
    repaired = repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    assert repaired.report().collect() == repaired.turns().collect() == []


def test_sha256_by_key_streams_across_arrow_batches(spark):
    lines_df = make_df(
        spark, TURNS_SCHEMA, [(n % 2 or None, -n, None, f"line {n}") for n in range(9)]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        digests = collect_sorted_rows(
            sha256_by_key(lines_df, "conv_id", "turn", F.col("text"))
        )
    joined = ("\n".join(f"line {n}" for n in range(last, -1, -2)) for last in (8, 7))
    assert digests == [
        (key, hashlib.sha256(text.encode()).hexdigest())
        for key, text in zip((None, 1), joined)
    ]


def test_rejects_zero_insert_cost_and_negative_costs():
    for invalid_costs in ({"insert": 0}, {"delete": -1}):
        with pytest.raises(ValueError):
            EditCosts(**invalid_costs)
