"""Repair conversations so that each has an optional system turn followed by user/assistant pairs.

Turns are range-partitioned, sorted once and split into *segments* of bounded length, which limits how much of a
conversation a task holds. Most conversations fit in one segment and are searched without another shuffle. For longer
ones, each segment is searched for every pair of start and end states, and only those small summaries are combined to
find the optimal path across segments. The result is identical to a single search over the whole conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from isohyet.functions import exprs
from isohyet.llm import edit_search
from isohyet.llm.edit_search import (
    BLANK,
    DUPLICATE,
    EMPTY,
    INSTRUCTED,
    SOUND,
    STATES,
    TRUNCATED,
    EditCosts,
    Edits,
)
from isohyet.llm.frames import restore_input_columns, group_starts, packed, make_row_udf
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

SEGMENT_TURNS = 512

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_FINAL_MARKS = ".!?"
_TURN_COLUMNS = ["turn", "initial", "fault", "said", "given"]
# Range partitioning uses only a prefix of the text; the sort within each partition uses the full text.
_RANGE_KEY_CHARS = 64
_PLAN_CACHE_SIZE = 4096
_PLAN_SCHEMA = "cost long, audit string, steps array<struct<edit: string, place: int, role: string>>"


@dataclass(frozen=True)
class RepairedConversations:
    """Conversation segments and their edit plans."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows with their zero-based ``position`` in the conversation and ``edit`` (K, R or I).

        Existing rows keep ``turn`` and their other columns. Inserted rows have empty text and are otherwise null.
        """
        rows_sql = "transform(plan.steps, step -> struct(step.edit, step.role, get(given, step.place) AS given))"
        exploded = self.segments.selectExpr(
            "conv_id", "first_position", f"posexplode({rows_sql}) AS (place, row)"
        )
        repaired = exploded.selectExpr(
            "row.given",
            "conv_id",
            "coalesce(row.role, row.given.role) AS role",
            "coalesce(row.given.text, '') AS text",
            "first_position + place AS position",
            "row.edit",
        )
        return restore_input_columns(repaired)

    def report(self) -> DataFrame:
        """Return each conversation's fault counts and the ``cost`` and ``audit`` of its repair.

        ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault. ``gaps`` counts missing numbers
        between the lowest and highest turn, and ``illegal`` counts invalid role transitions between adjacent turns.
        """

        def concat_segments(column: str) -> str:
            return f"array_join(sort_array(collect_list(struct(segment, {column} AS text))).text, '')"

        # Only a segment's lowest and highest turn numbers can also appear in another segment.
        endpoints_sql = "array_compact(array(array_min(turn), array_max(turn)))"
        conversations = (
            self.segments.withColumn("ends", F.expr(endpoints_sql))
            .groupBy("conv_id")
            .agg(
                *exprs(
                    "array_distinct(flatten(collect_list(ends))) AS ends",
                    "sum(size(array_except(array_compact(turn), ends))) AS n_inner",
                    f"{concat_segments('initials')} AS initials",
                    f"{concat_segments('faults')} AS faults",
                    "sum(plan.cost) AS cost",
                    f"{concat_segments('plan.audit')} AS audit",
                )
            )
        )
        span_sql = "CAST(array_max(ends) AS DECIMAL(20)) - array_min(ends) + 1"
        faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        return conversations.selectExpr(
            "conv_id",
            f"try_cast(coalesce({span_sql} - size(ends) - n_inner, 0) AS BIGINT) AS gaps",
            *(
                f"bigint(length(faults) - length(replace(faults, '{code}'))) AS {name}"
                for name, code in faults.items()
            ),
            "length(regexp_replace(initials, 's(?=u)|u(?=a)|a(?=u)', '')) - 1L AS illegal",
            "cost",
            "audit",
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> RepairedConversations:
    """Apply the minimum-cost edits to each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are ordered by ``turn`` (nulls first), then role, then text. Roles are identified by their first character; a
    null or empty role matches none of the three. A turn is *blank* if its text is null or whitespace, otherwise a
    *duplicate* if its role and text appeared earlier (e.g. a repeated row), otherwise *truncated* unless it ends a
    sentence. Blank and duplicate turns are always deleted. Cost ties go to the lexicographically smallest audit.

    Rows with a null ``conv_id`` form one conversation. Texts and conversations can be any length, and empty input
    produces empty results.
    """
    if segment_turns < 1:
        raise ValueError("a segment needs room for a turn")
    scratch = ScratchFolder(turns.sparkSession)
    segments = scratch.keep(_split_into_segments(turns, segment_turns))
    states = scratch.keep(
        _resolve_segment_states(segments.where("NOT is_whole"), costs, scratch)
    )
    default_state_exprs = (
        f"{EMPTY} AS start",
        "int(NULL) AS end",
        "0L AS first_position",
    )
    complete = segments.where("is_whole").selectExpr("*", *default_state_exprs)
    resolved = complete.unionByName(
        segments.where("NOT is_whole").drop("faults").join(states, "segment")
    )
    plan_cache: dict[tuple, tuple] = {}

    def get_plan(*segment: str | int | None) -> tuple:
        """Return the segment's edit plan, cached per task because short conversations have few distinct patterns."""
        if segment not in plan_cache:
            if len(plan_cache) >= _PLAN_CACHE_SIZE:
                plan_cache.clear()
            plan_cache[segment] = _plan_segment_edits(costs, *segment)
        return plan_cache[segment]

    return RepairedConversations(
        resolved.withColumn(
            "plan",
            make_row_udf(get_plan, _PLAN_SCHEMA)("initials", "faults", "start", "end"),
        )
    )


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group consecutive turns into arrays with increasing segment ids. ``is_whole`` marks those known to be complete."""
    last_char = F.right(
        F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE_SPACE)), F.lit(1)
    )
    derived_columns = {
        "initial": F.rpad(F.coalesce("role", F.lit("")), 1, " "),
        "fault": F.when(last_char == "", BLANK)
        .when(last_char.isin(*_FINAL_MARKS), SOUND)
        .otherwise(TRUNCATED),
        "said": F.unhex(
            F.sha2(
                F.concat_ws(
                    ":", F.coalesce(F.length("role"), F.lit(-1)), "role", "text"
                ),
                256,
            )
        ),
        "segment": F.monotonically_increasing_id(),
    }
    keys = ["conv_id", "turn", "role"]
    partitioned = turns.repartitionByRange(
        *keys, F.left("text", F.lit(_RANGE_KEY_CHARS))
    )
    ordered = packed(
        partitioned.sortWithinPartitions(*keys, "text"), *keys, "text"
    ).withColumns(derived_columns)
    rows = ordered.select("conv_id", "segment", *_TURN_COLUMNS)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv_starts = group_starts(batch["conv_id"])
            sizes = np.diff(conv_starts, append=len(batch))
            starts = np.flatnonzero(
                (np.arange(len(batch)) - np.repeat(conv_starts, sizes)) % segment_turns
                == 0
            )
            # The first and last conversations in a batch may span other batches.
            is_whole = sizes <= segment_turns
            is_whole[[0, -1]] = False
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            columns = {
                name: batch[name].take(starts) for name in ("conv_id", "segment")
            }
            columns |= {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in _TURN_COLUMNS
            }
            yield pa.record_batch(
                columns | {"is_whole": np.repeat(is_whole, sizes)[starts]}
            )

    schema = StructType()
    for field in rows.schema.toNullable():
        schema.add(
            field.name,
            (
                ArrayType(field.dataType)
                if field.name in _TURN_COLUMNS
                else field.dataType
            ),
        )
    segments = rows.mapInArrow(split_batches, schema.add("is_whole", BooleanType()))
    codes = {
        "initials": F.array_join("initial", ""),
        "faults": _with_repeats("array_position(said, said[i]) <= i"),
    }
    return segments.withColumns(codes).drop("initial", "fault")


def _with_repeats(predicate: str) -> Column:
    """Concatenate the ``fault`` array, marking non-blank turn ``i`` as a duplicate if the SQL ``predicate`` holds."""
    faults_sql = f"transform(fault, (code, i) -> IF(code != '{BLANK}' AND {predicate}, '{DUPLICATE}', code))"
    return F.expr(f"array_join({faults_sql}, '')")


def _resolve_segment_states(
    segments: DataFrame, costs: EditCosts, scratch: ScratchFolder
) -> DataFrame:
    """Compute the full ``faults``, ``start`` and ``end`` states and ``first_position`` of possibly partial segments."""
    digests = segments.selectExpr(
        "struct(conv_id) AS conv", "segment", "explode(array_distinct(said)) AS digest"
    )
    stats = digests.groupBy("conv", "digest").agg(
        F.min("segment").alias("first"), F.count("*").alias("n_segments")
    )
    duplicates = digests.join(stats.where("n_segments > 1"), ["conv", "digest"]).where(
        "segment > first"
    )
    seen_digests = duplicates.groupBy("segment").agg(
        F.collect_list("digest").alias("earlier")
    )
    joined = segments.join(seen_digests, "segment", "left").withColumn(
        "fault", F.split("faults", "")
    )
    faults = _with_repeats("array_contains(earlier, said[i])").alias("faults")
    codes = scratch.keep(joined.select("conv_id", "segment", "initials", faults))

    def find_transitions(initials: str, faults: str) -> list[list[tuple]]:
        """For each start state, return the best transition to each reachable end state, sorted by audit."""
        matrix = (
            [
                edit_search.find_min_cost_edits(initials, faults, costs, start, end)
                for end in STATES
            ]
            for start in STATES
        )
        feasible = (
            sorted(set(row) - {edit_search.IMPOSSIBLE}, key=lambda edits: edits.audit)
            for row in matrix
        )
        return [
            [
                (edits.cost, edits.state, len(edits.audit.replace("D", "")))
                for edits in row
            ]
            for row in feasible
        ]

    def select_best_path(conversation: Record) -> Iterator[Record]:
        segment_ids, tables = zip(
            *(
                (segment["segment"], segment["ways"])
                for segment in conversation["parts"]
            )
        )
        ranked = [
            [
                [
                    Edits(entry["cost"], str(rank), entry["state"])
                    for rank, entry in enumerate(row)
                ]
                for row in table
            ]
            for table in tables
        ]
        path = edit_search.join_parts(ranked, costs)
        row_counts = (
            table[start][int(edits.audit)]["n_rows"]
            for table, (start, edits) in zip(tables, path)
        )
        for segment_id, (start, edits), position in zip(
            segment_ids, path, accumulate(row_counts, initial=0)
        ):
            end = None if segment_id == segment_ids[-1] else edits.state
            yield {
                "segment": segment_id,
                "start": start,
                "end": end,
                "first_position": position,
            }

    transitions = make_row_udf(
        find_transitions, "array<array<struct<cost: long, state: int, n_rows: int>>>"
    )("initials", "faults")
    grouped = (
        repartition_for_parallelism(codes, "segment")
        .withColumn("ways", transitions)
        .groupBy("conv_id")
    )
    conversations = grouped.agg(
        F.sort_array(F.collect_list(F.struct("segment", "ways"))).alias("parts")
    )
    states = map_records(
        conversations,
        select_best_path,
        "segment long, start int, end int, first_position long",
    )
    return states.join(codes.select("segment", "faults"), "segment")


def _plan_segment_edits(
    costs: EditCosts, initials: str, faults: str, start: int, end: int | None
) -> tuple:
    """Return a segment's cost, audit and steps: the edit, source index and any new role for each repaired row."""
    best = edit_search.find_min_cost_edits(initials, faults, costs, start, end)
    steps = []
    state = start
    indices = iter(range(len(initials)))
    for edit in best.audit:
        index = None if edit == "I" else next(indices)
        if edit != "D":
            steps.append(
                (edit, index, None if edit == "K" else edit_search.expected_role(state))
            )
            state = (
                INSTRUCTED
                if edit == "K" and initials[index] == "s"
                else edit_search.next_state(state)
            )
    return best.cost, best.audit, steps
