"""Tests for token IDs, cached counts and sequence packing against the reference tokenizer libraries."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isohyet.llm import queries
from isohyet.llm.encoding import Tokenizer, pack_ids
from isohyet.llm.packing import assemble_sequences, pack_documents, pack_sum_of_squares
from isohyet.llm.token_cache import count_tokens
from tests.builders import read_table, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    write_corpus,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x7f\x85\xa0   　'.,<|>aZ7é—日",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def load_reference_encoder(filename: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(queries.TOKENIZER_FILE)


@settings(max_examples=2000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4
    )
)
def test_word_cache_preserves_token_ids(tokenizer, encode, texts):
    assert list(tokenizer.encode(pa.array(texts, pa.binary()))) == [
        pack_ids(encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "file", [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, tmp_path, file):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS), Tokenizer(spark, file), tmp_path
    )
    reference_encoder = load_reference_encoder(file)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = {
        doc_id: (len(text.encode()), len(reference_encoder(text)))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    call_log = tmp_path / "calls"
    cache_dir = tmp_path / "cache"

    class LoggingTokenizer(Tokenizer):
        def encode(self, batch):
            with call_log.open("ab") as log:
                log.write(b"".join(text + b"\n" for text in batch.to_pylist()))
            return super().encode(batch)

    def run_token_count(texts, filename=queries.TOKENIZER_FILE, **options):
        call_log.write_text("")
        counts_df = count_tokens(
            documents(spark, texts),
            LoggingTokenizer(spark, filename),
            cache_dir,
            **options,
        )
        return [
            hit for _, hit in collect_sorted_rows(counts_df, "doc_id", "was_cached")
        ], sorted(call_log.read_text().splitlines())

    assert run_token_count(["a", "b", "a", None, ""]) == ([False] * 5, ["", "a", "b"])
    assert run_token_count(["b", "c", "c"]) == ([True, False, False], ["c"])
    assert run_token_count(["A", "C"], normalise=F.lower) == ([True, True], [])
    assert run_token_count(["a"], "word_bpe_49k.json") == ([False], ["a"])
    assert spark.read.parquet(str(cache_dir)).count() == 5


def test_over_limit_is_set_only_above_sequence_length(spark, tmp_path):
    data = write_corpus(
        tmp_path, [{"doc_id": n, "text": " a" * n} for n in (1024, 1025)]
    )
    counts = collect_by_doc_id(
        queries.token_counts(spark, data), "n_tokens", "over_limit"
    )
    assert counts == {1024: (1024, False), 1025: (1025, True)}


def test_each_placement_minimises_the_sum_of_squares():
    capacity, rng = 20, random.Random(1)
    lengths = [rng.randint(1, capacity) for _ in range(300)]
    gaps_by_bin = {}

    def compute_cost(bin_id: int, length: int) -> tuple[int, int]:
        gap_counts = Counter(
            gap - length * (other_id == bin_id) for other_id, gap in gaps_by_bin.items()
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if gap),
            gaps_by_bin[bin_id],
        )

    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, capacity))
    ):
        if candidate_bins := [
            other_id for other_id, gap in gaps_by_bin.items() if gap >= length
        ]:
            assert compute_cost(bin_id, length) == min(
                compute_cost(other_id, length) for other_id in candidate_bins
            )
        assert bin_id in candidate_bins or bin_id == item_index
        assert offset == capacity - gaps_by_bin.setdefault(bin_id, capacity)
        gaps_by_bin[bin_id] -= length


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, n) for n in range(90)),
        *(" a" * n for n in (62, 63, 64, 127)),
    ]
    chunks_df = pack_documents(
        documents(spark, texts), tokenizer, capacity=64, end_id=2, shard_pieces=30
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64

    chunks_by_doc = defaultdict(list)
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_sorted_rows(
        chunks_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    ):
        assert (chunk_index, 4 * start) == (
            len(chunks_by_doc[doc_id]),
            sum(map(len, chunks_by_doc[doc_id])),
        )
        assert length == 64 or (chunk_index == 0 and length > 0)
        chunks_by_doc[doc_id].append(
            sequences[sequence_id][4 * offset : 4 * (offset + length)]
        )
    assert [b"".join(chunks) for chunks in chunks_by_doc.values()] == [
        pack_ids([*encode(text or ""), 2]) for text in texts
    ]


def test_packing_query_produces_contiguous_sequences_with_low_padding(
    spark, medium_data, encode
):
    token_ids = {
        row["doc_id"]: [*encode(row["text"]), 2]
        for row in read_table(medium_data, "documents")
    }
    sequences = defaultdict(list)
    for chunk in queries.best_fit_packing(spark, medium_data).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 1024
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(length for chunks in sequences.values() for _, length in chunks)
        == total_tokens
    )
    assert len(sequences) <= 1.01 * math.ceil(total_tokens / 1024)
