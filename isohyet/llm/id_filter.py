"""Shuffle-free prefiltering of documents against a table of ids.

Joining a corpus directly to such a table would shuffle every text. Instead, a size-bounded blocked Bloom filter
(Putze et al., 2007) is probed during the scan, and only the rows that pass it go on to the exact join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import HASH_JOIN, unused_column_name
from isohyet.sources.workspace import ScratchFolder

# Maximum Bloom filter size in 64-bit words. The filter is broadcast as one row per word.
MAX_WORDS = 1 << 20
# Maximum build-side rows per task for a hash join, which cannot spill to disk.
MAX_HASHED_ROWS = 2_000_000

# Target ids per word (about 2% false positives), and the saturation point at which most ids would pass.
_IDS_PER_WORD, _IDS_IN_FULL_WORD = 6, 32
_BITS_PER_ID = 4


class IdTable:
    """A narrow lookup table keyed by ``doc_id``, materialised in ``scratch`` with a Bloom filter of its ids."""

    def __init__(self, rows: DataFrame, scratch: ScratchFolder):
        self._rows, self._n_rows = scratch.keep_measured(rows, F.count("*"))
        self._n_words = min(max(math.ceil(self._n_rows / _IDS_PER_WORD), 1), MAX_WORDS)
        self._words = None
        if self._n_rows <= MAX_WORDS * _IDS_IN_FULL_WORD:
            words = self._rows.groupBy(self._word().alias("word")).agg(
                F.bit_or(_id_bitmask()).alias("bits")
            )
            self._words = scratch.keep(words)

    def for_join(self) -> DataFrame:
        """Return the rows with a join strategy hint.

        A hash join avoids sorting the texts, so it is used if the rows fit in task memory. Otherwise the hint is
        for a sort-merge join, which can spill.
        """
        n_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self._rows.hint(
            HASH_JOIN if self._n_rows <= n_partitions * MAX_HASHED_ROWS else "merge"
        )

    def split(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``docs`` into possible matches and definite non-matches. Each document is in exactly one of them.

        If there are too many ids for the Bloom filter, every document is a possible match.
        """
        if self._words is None:
            return docs, docs.limit(0)
        word_col, bits_col = (
            f"{unused_column_name(docs)}{name}" for name in self._words.columns
        )
        bloom_filter = F.broadcast(self._words.toDF(word_col, bits_col))
        may_match = (F.col(word_col) == self._word()) & (
            F.col(bits_col).bitwiseAND(_id_bitmask()) == _id_bitmask()
        )
        return docs.join(bloom_filter, may_match, "left_semi"), docs.join(
            bloom_filter, may_match, "left_anti"
        )

    def concerned(self, docs: DataFrame) -> DataFrame:
        """Return the documents whose ``doc_id`` is in this table, with no false positives."""
        return self.split(docs)[0].join(self.for_join(), "doc_id", "left_semi")

    def _word(self) -> Column:
        return F.expr(
            f"shiftrightunsigned(xxhash64(bigint(doc_id)), {6 * _BITS_PER_ID}) % {self._n_words}"
        )


def _id_bitmask() -> Column:
    """Return an id's bitmask within its word. Each bit position uses six hash bits; the rest select the word."""
    positions = (
        f"int(shiftright(xxhash64(bigint(doc_id)), {6 * i}) & 63)"
        for i in range(_BITS_PER_ID)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
