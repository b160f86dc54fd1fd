"""Test operators on a skewed corpus (one third exact duplicates, one third near-duplicates) with hot keys salted."""

import pytest

from isohyet.llm.decontamination import flag_contaminated
from isohyet.llm.encoding import Tokenizer
from isohyet.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from isohyet.llm.phrase_dedup import remove_repeated_phrases
from isohyet.llm.queries import TOKENIZER_FILE
from isohyet.llm.suffix_dedup import remove_repeated_bytes
from isohyet.llm.token_cache import count_tokens
from isohyet.operators import hot_keys
from tests.builders import make_df
from tests.llm.corpus import collect_by_doc_id, documents, generate_prose

COPIED = generate_prose(100, 40, "bb")
TEMPLATE = generate_prose(200, 100, "cc")
COPIES = range(12)
VARIANTS = range(12, 24)
OTHERS = range(24, 36)
TEXTS = (
    [COPIED for _ in COPIES]
    + [f"{TEMPLATE} {chr(53 + n)}" for n in VARIANTS]
    + [generate_prose(n, 40) for n in OTHERS]
)


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 3)
    return documents(spark, TEXTS)


def test_each_duplicate_group_forms_one_cluster(docs):
    expected = (
        dict.fromkeys(COPIES, 0) | dict.fromkeys(VARIANTS, 12) | {n: n for n in OTHERS}
    )
    assert (
        collect_by_doc_id(
            cluster_near_duplicates(docs, SimilarityConfig(block_docs=4)), "class_id"
        )
        == expected
    )


def test_phrase_dedup_keeps_only_first_occurrence(docs):
    expected = (
        dict.fromkeys(COPIES, 40)
        | dict.fromkeys(VARIANTS, 100)
        | dict.fromkeys([0, 12, *OTHERS], 0)
    )
    assert (
        collect_by_doc_id(remove_repeated_phrases(docs, key_rows=8), "n_removed")
        == expected
    )


def test_byte_dedup_keeps_only_first_occurrence(docs):
    expected = {n: text.encode() for n, text in enumerate(TEXTS)}
    expected |= dict.fromkeys(COPIES[1:], b"") | {
        n: expected[n][-1:] for n in VARIANTS[1:]
    }
    assert (
        collect_by_doc_id(remove_repeated_bytes(docs, key_rows=8), "kept") == expected
    )


def test_flags_contamination_in_every_duplicate(spark, docs):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, COPIED), (2, TEMPLATE), (3, TEXTS[-1])]
    )
    expected = (
        dict.fromkeys(COPIES, 1)
        | dict.fromkeys(VARIANTS, 2)
        | dict.fromkeys(OTHERS)
        | {35: 3}
    )
    assert (
        collect_by_doc_id(flag_contaminated(docs, benchmark_df), "item_id") == expected
    )


def test_counts_tokens_for_every_duplicate_with_cold_and_warm_cache(
    spark, docs, tmp_path
):
    tokenizer = Tokenizer(spark, TOKENIZER_FILE)
    cold, warm = (
        collect_by_doc_id(
            count_tokens(docs, tokenizer, str(tmp_path)), "n_tokens", "was_cached"
        )
        for _ in range(2)
    )
    assert len(cold) == len(TEXTS) and {cold[n] for n in COPIES} == {
        (cold[0][0], False)
    }
    assert warm == {n: (n_tokens, True) for n, (n_tokens, _) in cold.items()}
