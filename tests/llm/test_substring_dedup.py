"""Tests for phrase and suffix-array deduplication against brute-force references."""

import hashlib
import os.path
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm import queries
from isohyet.llm.phrase_dedup import find_repeated_phrases, remove_repeated_phrases
from isohyet.llm.stretches import (
    ByteSequence,
    WindowConfig,
    WordSequence,
    search_stretches,
)
from isohyet.llm.suffix_array import SuffixArray
from isohyet.llm.suffix_dedup import remove_repeated_bytes
from isohyet.sources.workspace import ScratchFolder
from tests.builders import read_table
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    write_corpus,
)


def make_repetitive_corpus() -> dict[int, str | None]:
    """Build a corpus of duplicate, overlapping, periodic and edge-case texts with random signed IDs."""
    rng = random.Random(3)
    passage = generate_prose(100, 70)
    line = generate_prose(101, 16)
    texts = [generate_prose(102, 40)] * 30 + [
        f"{generate_prose(n, 9)}\n{line}\n{generate_prose(n + 50, 9)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_prose(n, 20)}  {passage[rng.randrange(200) :]} {generate_prose(n + 9, 20)}"
        for n in range(200, 210)
    ]
    texts += [" ".join(rng.choices("xy", k=300)) for _ in range(6)] + [
        f"{generate_prose(103, 30)} " * 3
    ] * 2
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 150,
        "la " * 14,
        EDGE_CASE_TEXTS[-1][195_000:200_000],
    ]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


def find_repeated_positions(
    sequences: dict[int, tuple | bytes], width: int, within: bool
) -> dict[int, set[int]]:
    first_seen = {}
    repeated_positions = {doc_id: set() for doc_id in sequences}
    for doc_id, units in sorted(sequences.items()):
        for start in range(len(units) - width + 1):
            first_occurrence = first_seen.setdefault(
                units[start : start + width], (doc_id, start)
            )
            if first_occurrence[0] < doc_id or (within and first_occurrence[1] < start):
                repeated_positions[doc_id].update(range(start, start + width))
    return repeated_positions


def drop_positions(units: tuple | bytes, positions: set[int]) -> list:
    return [unit for position, unit in enumerate(units) if position not in positions]


def split_words(texts: dict[int, str | None]) -> dict[int, tuple]:
    return {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("key_rows", [2048, 8])
def test_phrase_dedup_matches_brute_force(spark, key_rows):
    texts = make_repetitive_corpus()
    words = split_words(texts)
    repeated_positions = find_repeated_positions(words, 13, within=False)
    result = collect_by_doc_id(
        remove_repeated_phrases(documents(spark, texts), key_rows=key_rows),
        "text",
        "n_words",
        "n_removed",
    )
    assert result.keys() == texts.keys()
    for doc_id, (text, n_words, n_removed) in result.items():
        assert (n_words, n_removed) == (
            len(words[doc_id]),
            len(repeated_positions[doc_id]),
        )
        assert text.encode().split() == drop_positions(
            words[doc_id], repeated_positions[doc_id]
        )
        assert n_removed or text == (texts[doc_id] or "")


def test_finds_all_occurrences_of_repeated_phrases(spark):
    texts = make_repetitive_corpus()
    locations_by_phrase = defaultdict(list)
    for doc_id, words in split_words(texts).items():
        for start in range(len(words) - 12):
            locations_by_phrase[words[start : start + 13]].append((doc_id, start))
    repeated = [
        locations
        for locations in locations_by_phrase.values()
        if min(locations)[0] < max(locations)[0]
    ]
    expected = [
        (*location, location[0] > min(locations)[0])
        for locations in repeated
        for location in locations
    ]
    spans = find_repeated_phrases(documents(spark, texts), key_rows=16).collect()
    actual = [
        (span.doc_id, start, span.is_repeat)
        for span in spans
        for start in range(span.start, span.stop - 12)
    ]
    assert sorted(actual) == sorted(expected)


def test_phrase_dedup_preserves_surrounding_whitespace(spark):
    result = remove_repeated_phrases(
        documents(spark, ["a b c", " x\n\na\tb  c y\nz ", "A b c"]), width=3
    )
    assert collect_by_doc_id(result, "text") == {
        0: "a b c",
        1: " x\n\ny\nz ",
        2: "A b c",
    }


def test_substring_dedup_query_matches_sql(spark, small_data, tmp_path):
    edge_case_docs = [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS[:-1] * 2)
    ]
    data = write_corpus(tmp_path, read_table(small_data, "documents") + edge_case_docs)
    assert_same_table(
        queries.substring_dedup(spark, data),
        run_sql(queries.duckdb_sql("substring_dedup"), data),
    )


@pytest.mark.parametrize("width, key_rows", [(100, 2048), (24, 8)])
def test_byte_dedup_matches_brute_force(spark, width, key_rows):
    texts = make_repetitive_corpus()
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    repeated_positions = find_repeated_positions(encoded_texts, width, within=True)
    result = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts), width, key_rows),
        "kept",
        "removed",
    )
    assert result.keys() == texts.keys()
    for doc_id, (deduped_bytes, spans) in result.items():
        assert deduped_bytes == bytes(
            drop_positions(encoded_texts[doc_id], repeated_positions[doc_id])
        )
        assert [
            position for start, stop in spans for position in range(start, stop)
        ] == sorted(repeated_positions[doc_id])
        assert len(spans) == sum(
            position - 1 not in repeated_positions[doc_id]
            for position in repeated_positions[doc_id]
        )


def test_suffix_array_dedup_counts_overlaps_and_respects_document_boundaries(
    spark, tmp_path
):
    text = generate_prose(1, 60)[:200]
    texts = [
        text[:60],
        text[60:120],
        text,
        f"é{text[:99]}#{text[100:]}é",
        "z" * 101,
        None,
    ]
    data = write_corpus(
        tmp_path, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    result = collect_by_doc_id(
        queries.suffix_array_dedup(spark, data),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    expected = {
        2: (200, 0, 0, text),
        3: (204, 100, 1, f"é{text[:99]}#é"),
        4: (101, 100, 1, "z"),
        5: (0, 0, 0, ""),
    }
    for doc_id, (*counts, deduped_text) in expected.items():
        assert result[doc_id] == (
            *counts,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )


def test_long_periodic_texts_with_same_key_keep_only_first_period(spark):
    result = remove_repeated_bytes(documents(spark, ["la " * 400_000, "la " * 300_001]))
    assert collect_by_doc_id(result, "kept") == {0: b"la ", 1: b""}


@pytest.mark.parametrize(
    "windows",
    [WindowConfig(WordSequence, 13, False), WindowConfig(ByteSequence, 100, True)],
    ids=["words", "bytes"],
)
def test_duplicates_and_common_lines_do_not_cause_key_skew(spark, windows):
    texts = [generate_prose(0, 30)] * 300 + [
        f"{generate_prose(n, 14)} {generate_prose(1, 18)} {generate_prose(-n, 14)}"
        for n in range(2, 302)
    ]

    def count_rows_per_key(shard):
        keys, counts = np.unique(shard["key"].to_numpy(), return_counts=True)
        return {"start": keys, "stop": counts}

    with ScratchFolder(spark) as scratch:
        key_counts_df = search_stretches(
            documents(spark, texts),
            windows,
            count_rows_per_key,
            100,
            scratch,
            key_rows=64,
        )
        assert key_counts_df.selectExpr("max(stop)").first()[0] <= 64


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 97, 255]), min_size=8, max_size=80).map(bytes),
    st.integers(1, 8),
    st.data(),
)
def test_two_stage_sort_orders_arbitrary_suffixes(text, depth, data):
    starts = sorted(data.draw(st.sets(st.integers(0, len(text) - depth), min_size=1)))
    suffixes = SuffixArray(text, np.array(starts), depth)
    prefixes = [text[start : start + depth] for start in suffixes.order]
    assert sorted(suffixes.order) == starts
    assert prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert suffixes.common_prefixes().tolist() == [0, *lcp_lengths]
