"""Test the piece table, and check fill-in-the-middle examples against string slicing, SQL and a round trip."""

import hashlib
import re
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from isohyet.llm import queries
from isohyet.llm.infilling import Infilling
from isohyet.llm.piece_table import Piece, PieceTable, invert_permutation
from tests.builders import make_df, read_table, collect_sorted_rows
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    write_corpus,
)

# Synthetic texts containing sentinels, or partial sentinels that could look complete at a split boundary.
INFILL_EDGE_CASES = [
    "a <M> b",
    "<P>",
    *["<P<S<M", "P>S>M>", "<<>>", "é😀a\u0301b", "x"] * 12,
]


def reference_infill(doc_id: int, text: str) -> tuple:
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(b"1:%d" % doc_id).hexdigest()
    first_hash, second_hash, sample_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted(
        split_hash % (len(tokens) + 1) for split_hash in (first_hash, second_hash)
    )
    prefix, middle, suffix = map(
        "".join, (tokens[:low], tokens[low:high], tokens[high:])
    )
    if form_hash % 100 < 20:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.binary(max_size=20), st.data())
def test_piece_table_split_and_permute_round_trips_with_correct_digest(text, data):
    offsets = data.draw(st.lists(st.integers(0, len(text)), max_size=5))
    table = reduce(
        PieceTable.cut, offsets, PieceTable([text], [Piece(0, 0, len(text))])
    )
    assert [piece.start for piece in table.pieces] == [0, *sorted(offsets)]
    order = data.draw(st.permutations(range(len(offsets) + 1)))
    permuted = table.arranged(order)
    assert (
        permuted.buffers[0] is text
        and permuted.sha256() == hashlib.sha256(b"".join(permuted.views())).hexdigest()
    )
    assert b"".join(permuted.arranged(invert_permutation(order)).views()) == text


def test_cut_rejects_out_of_range_offset():
    with pytest.raises(IndexError):
        PieceTable([b"ab"], [Piece(0, 0, 2)]).cut(3)


def test_examples_match_reference_and_round_trip(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *INFILL_EDGE_CASES,
                *(generate_prose(n, n, "bb") for n in range(60)),
            ],
            -5,
        )
    )
    examples_df = Infilling().transform(documents(spark, texts))
    expected = {
        doc_id: reference_infill(doc_id, text or "") for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            examples_df, "n_tokens", "form", "prefix_chars", "middle_chars", "output"
        )
        == expected
    )
    assert {row[1] for row in expected.values()} == {"plain", "psm", "spm"}
    assert 0 in {row[3] for row in expected.values()}
    restored_df = Infilling().restore(examples_df.select("doc_id", "output", "form"))
    assert collect_by_doc_id(restored_df, "restored") == {
        doc_id: text or "" for doc_id, text in texts.items()
    }


def test_streamed_digests_match_sql(spark, small_data, tmp_path):
    edge_case_docs = [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS + INFILL_EDGE_CASES)
    ]
    data_dir = write_corpus(
        tmp_path, read_table(small_data, "documents") + edge_case_docs
    )
    assert_same_table(
        queries.fill_in_middle(spark, data_dir),
        run_sql(queries.duckdb_sql("infilling_digests"), data_dir),
    )


def test_handles_custom_config_conflicting_columns_and_null_ids(spark):
    infilling = Infilling(7, 100, 100, ("«pré»", "[suffix]", "<|m|>"))
    text = f"<P> {generate_prose(1, 9)}"
    schema = "doc_id long, text string, FORM string, pieces string, `a.b` string"
    examples_df = infilling.transform(
        make_df(spark, schema, [(n, text, "x", "y", "mine") for n in (1, 1, None)])
    )
    null_id_row, first, second = collect_sorted_rows(
        infilling.restore(examples_df), "doc_id", "output", "form", "restored", "`a.b`"
    )
    assert first == second and first[1].startswith("[suffix]")
    assert first[2:] == null_id_row[2:] == ("spm", text, "mine")


def test_restore_returns_null_for_malformed_examples(spark):
    # Deliberately malformed examples, followed by two valid ones.
    rows = [
        ("<P>a<M>b", "psm"),
        ("x<P><S><M>", "psm"),
        ("<P>a<S>b<M>c", "spm"),
        ("a", None),
        (None, "psm"),
    ]
    rows += [(None, "plain"), ("<S>c<P>a<M>b", "spm")]
    examples_df = make_df(
        spark,
        "doc_id long, output string, form string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    assert collect_by_doc_id(Infilling().restore(examples_df), "restored") == dict(
        enumerate([None] * 5 + ["", "abc"])
    )


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("##", "<S>", "<M>"), ("", "a", "b"), ("ab", "bc", "x")],
)
def test_rejects_sentinels_that_could_overlap(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        Infilling(sentinels=sentinels)
