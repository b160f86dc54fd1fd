"""Substring deduplication with Aho-Corasick automata over repeated phrases.

A single automaton over all repeated phrases would not fit on one machine, and scanning the corpus with every
automaton shard would cost corpus size times shard count. Phrases and text are therefore co-partitioned (see
``stretches``): each segment of a document is routed to the only automaton that can match it.
"""

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from isohyet.llm.frames import (
    Columns,
    hint_shuffle_join,
    make_row_udf,
    to_utf8,
    with_derived_columns,
    join_results,
)
from isohyet.llm.stretches import (
    KEY_ROWS,
    WindowConfig,
    WordSequence,
    search_stretches,
    merge_spans_by_document,
)
from isohyet.llm.text import cut_out, positions_in_groups, run_starts
from isohyet.sources.workspace import ScratchFolder

PHRASE_WORDS = 13

# An automaton scans a state's transitions linearly, so many small automata are faster than one large one.
_SHARD_STRETCHES = 768


def find_repeated_phrases(
    docs: DataFrame, width: int = PHRASE_WORDS, key_rows: int = KEY_ROWS
) -> DataFrame:
    """Find every occurrence of a ``width``-word phrase that appears in two or more documents.

    Each row is a run of consecutive occurrences: ``doc_id``, the word range from ``start`` to ``stop`` (exclusive),
    and ``is_repeat``, which is true if a document with a smaller id also contains these phrases. Ranges may overlap.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        return ScratchFolder(docs.sparkSession).keep(
            _find_occurrences(docs, width, key_rows, scratch)
        )


def remove_repeated_phrases(
    docs: DataFrame, width: int = PHRASE_WORDS, key_rows: int = KEY_ROWS
) -> DataFrame:
    """Remove from ``text`` every ``width``-word phrase that also appears in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``, both counted on the input. Words are compared exactly. Each word is removed
    with its trailing whitespace, and the rest of the text is unchanged. Phrases that repeat only within one document
    or among rows with the same id are kept, and nothing is removed from rows with a null id. Null text becomes empty.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        repeats = _find_occurrences(docs, width, key_rows, scratch).where("is_repeat")
        spans = hint_shuffle_join(
            ScratchFolder(docs.sparkSession).keep(merge_spans_by_document(repeats))
        )
    remove_udf = make_row_udf(
        _remove_words, "kept binary, n_words long, n_removed long"
    )

    def derive_columns(result: Column) -> dict[str, Column]:
        return {
            "text": result.kept.cast("string"),
            "n_words": result.n_words,
            "n_removed": result.n_removed,
        }

    deduplicated = join_results(
        docs,
        spans,
        lambda match: {"text": remove_udf(to_utf8(), match.starts, match.stops)},
    )
    return with_derived_columns(deduplicated, deduplicated["text"], derive_columns)


def _find_occurrences(
    docs: DataFrame, width: int, key_rows: int, scratch: ScratchFolder
) -> DataFrame:
    config = WindowConfig(WordSequence, width, within_documents=False)
    return search_stretches(
        docs,
        config,
        partial(_search_shard, width=width),
        _SHARD_STRETCHES,
        scratch,
        key_rows,
    )


def _search_shard(shard: pa.Table, width: int) -> Columns:
    words = pc.split_pattern(shard["body"].combine_chunks(), " ")
    word_ids = (
        pc.dictionary_encode(words.flatten()).indices.to_numpy().astype("<u4") + 1
    )
    word_counts = pc.list_value_length(words).to_numpy()
    rows, positions = positions_in_groups(word_counts)
    phrase_fits = positions <= word_counts[rows] - width

    phrase_starts, first_docs = _verify_repeated_phrases(
        shard, word_ids, np.flatnonzero(phrase_fits), rows[phrase_fits], width
    )
    # Encode each distinct word in the shard as one character of the automaton's alphabet.
    starts, phrase_ids = _match_phrases(
        word_ids.tobytes().decode("utf-32-le", "surrogatepass"), phrase_starts, width
    )
    phrase_ids = phrase_ids[phrase_fits[starts]]
    starts = starts[phrase_fits[starts]]

    doc_ids = shard["doc_id"].to_numpy()[rows[starts]]
    is_repeat = first_docs[phrase_ids] < doc_ids
    runs = run_starts(2 * (starts - np.arange(len(starts)) + rows[starts]) + is_repeat)
    span_starts = (
        shard["start"].to_numpy()[rows[starts[runs]]] + positions[starts[runs]]
    )
    span_stops = span_starts + np.diff(runs, append=len(starts)) + width - 1
    return {
        "doc_id": doc_ids[runs],
        "start": span_starts,
        "stop": span_stops,
        "is_repeat": is_repeat[runs],
    }


def _verify_repeated_phrases(
    shard: pa.Table,
    word_ids: np.ndarray,
    starts: np.ndarray,
    rows: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the minimum document id of each phrase found verbatim in two or more documents."""
    ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
    packed = pa.Array.from_buffers(
        pa.binary(ngrams[0].nbytes), len(starts), [None, pa.py_buffer(ngrams.tobytes())]
    )
    phrase_ids = pc.dictionary_encode(packed).indices.to_numpy()
    order = np.argsort(phrase_ids)
    group_starts = run_starts(phrase_ids[order])
    first_docs = np.minimum.reduceat(
        shard["first_doc"].to_numpy()[rows[order]], group_starts
    )
    is_shared = first_docs < np.maximum.reduceat(
        shard["last_doc"].to_numpy()[rows[order]], group_starts
    )
    return starts[order[group_starts[is_shared]]], first_docs[is_shared]


def _match_phrases(
    encoded_text: str, phrase_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an automaton from the phrases at ``phrase_starts``, and return each match's start offset and phrase id."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, start in enumerate(phrase_starts.tolist()):
        automaton.add_word(encoded_text[start : start + width], phrase_id)
    automaton.make_automaton()
    matches = automaton.iter(encoded_text) if len(phrase_starts) else ()
    ends, phrase_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    return ends - width + 1, phrase_ids


def _remove_words(
    body: bytes, starts: list[int] | None, stops: list[int] | None
) -> tuple[bytes, int, int]:
    if starts is None:
        return body, len(body.split()), 0
    padded = np.frombuffer(b" " + body, np.uint8)
    is_space = (padded == 32) | ((padded >= 9) & (padded <= 13))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(body))
    n_words = len(offsets) - 1
    starts, stops = np.minimum([starts, stops], n_words)
    return (
        cut_out(body, offsets[starts].tolist(), offsets[stops].tolist()),
        n_words,
        int((stops - starts).sum()),
    )
