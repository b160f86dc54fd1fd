"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), for training autoregressive models to infill.

A document is split at two sampled token boundaries, and its middle is moved to the end. These edits only touch the
descriptors of a piece table; Spark assembles the output text only if that column is selected. Sampling depends only
on the seed and the document, so task retries are deterministic and no shuffle is needed.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import make_row_udf, to_utf8, with_derived_columns
from isohyet.llm.piece_table import Piece, PieceTable, invert_permutation

TEXT_BUFFER, SENTINEL_BUFFER = 0, 1

# Piece indices of a split document, and the piece order for each FIM form.
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = range(6)
PLAIN = "plain"
ORDERS = {
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}

_PIECES_SCHEMA = "array<struct<buffer: int, start: int, length: int>>"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Infilling:
    """Applies FIM to ``percent`` of the documents, using suffix-first (SPM) order for ``spm_percent`` of those.

    The ``sentinels`` mark the prefix, the suffix and the middle. A token is a run of ASCII letters, or any other
    single code point, so a split never falls inside a word or a character.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        sentinels = self.sentinels
        suffixes = [s[start:] for s in sentinels for start in range(1, len(s))]
        is_nested = any(sum(s in other for other in sentinels) > 1 for s in sentinels)
        if (
            len(sentinels) != 3
            or is_nested
            or any(s.startswith(suffix) for s in sentinels for suffix in suffixes)
        ):
            raise ValueError(
                "give three sentinels that cannot overlap, or outputs could not be restored"
            )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add each text's ``form``, its ``output``, and the ``pieces`` of text and sentinels that make up the output.

        Also adds ``n_tokens`` and, in code points, ``prefix_chars`` and ``middle_chars``. The form is psm, spm or
        plain. A text that is null, empty, contains a sentinel or is not sampled is plain: it passes through, and
        both lengths are null. If the two split points coincide, the middle is empty. Duplicate rows are split
        identically, and a row with a null ``doc_id`` is sampled by the hash of its text.
        """
        sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text", F.lit(""))
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), sampling_key), 256)
        draws = (
            F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
            for start in (1, 9, 17, 25)
        )
        fields = {
            "n_tokens": "long",
            "form": "string",
            "prefix_chars": "long",
            "middle_chars": "long",
        }
        fields["pieces"] = _PIECES_SCHEMA

        def derive_columns(plan: Column) -> dict[str, Column]:
            return {field: plan[field] for field in fields} | {
                "output": self._assemble("text", plan.pieces)
            }

        arrange_udf = make_row_udf(
            self._arrange, ", ".join(map(" ".join, fields.items()))
        )
        return with_derived_columns(
            docs, arrange_udf(to_utf8(), *draws), derive_columns
        )

    def restore(self, examples: DataFrame) -> DataFrame:
        """Invert the transformation using only ``output`` and ``form``.

        Adds the ``restored`` text and its ``restored_pieces``, which point into the output. A null output is treated
        as empty. Both columns are null if the form is unknown or its sentinels are missing.
        """

        def derive_columns(pieces: Column) -> dict[str, Column]:
            return {
                "restored_pieces": pieces,
                "restored": self._assemble("output", pieces),
            }

        return with_derived_columns(
            examples,
            make_row_udf(self._unarrange, _PIECES_SCHEMA)(to_utf8("output"), "form"),
            derive_columns,
        )

    def sha256(self, text_col: str, pieces_col: str) -> Column:
        """Return the SHA-256 of the text that ``pieces_col`` describes over ``text_col``, hashed incrementally."""

        def hash_pieces(body: bytes, pieces: list[dict] | None) -> str | None:
            return (
                pieces
                and self._table(body, [Piece(**piece) for piece in pieces]).sha256()
            )

        return make_row_udf(hash_pieces, "string")(to_utf8(text_col), pieces_col)

    def _table(self, body: bytes, pieces: list[Piece] | None = None) -> PieceTable:
        return PieceTable(
            (body, "".join(self.sentinels).encode()),
            pieces or [Piece(TEXT_BUFFER, 0, len(body))],
        )

    def _arrange(
        self,
        body: bytes,
        split_draw_a: int,
        split_draw_b: int,
        sample_draw: int,
        form_draw: int,
    ) -> tuple:
        table = self._table(body)
        sentinels = [sentinel.encode() for sentinel in self.sentinels]
        is_char_start, boundaries = _find_boundaries(body)
        n_tokens = len(boundaries) - 1
        if (
            not body
            or sample_draw % 100 >= self.percent
            or any(sentinel in body for sentinel in sentinels)
        ):
            return n_tokens, PLAIN, None, None, table.pieces

        form = "spm" if form_draw % 100 < self.spm_percent else "psm"
        low, high = sorted(
            int(boundaries[draw % len(boundaries)])
            for draw in (split_draw_a, split_draw_b)
        )
        starts = accumulate(map(len, sentinels), initial=0)
        fim_table = (
            table.cut(low)
            .cut(high)
            .extended(
                [
                    Piece(SENTINEL_BUFFER, *span)
                    for span in zip(starts, map(len, sentinels))
                ]
            )
        )
        char_counts = np.count_nonzero(is_char_start[:low]), np.count_nonzero(
            is_char_start[low:high]
        )
        return n_tokens, form, *char_counts, fim_table.arranged(ORDERS[form]).pieces

    def _unarrange(self, output: bytes, form: str | None) -> list[Piece] | None:
        table, stop = self._table(output), 0
        if form not in ORDERS:
            return table.pieces if form == PLAIN else None
        for piece_index in ORDERS[form][::2]:
            sentinel = self.sentinels[piece_index - PREFIX_MARK].encode()
            if (start := output.find(sentinel, stop)) < 0:
                return None
            table = table.cut(start).cut(stop := start + len(sentinel))
        if table.pieces[0].length:
            return None
        fim_table = table.arranged(range(1, len(table.pieces)))
        return (
            fim_table.arranged(invert_permutation(ORDERS[form]))
            .arranged((PREFIX, MIDDLE, SUFFIX))
            .pieces
        )

    def _assemble(self, text_col: str, pieces: Column) -> Column:
        sentinels = F.lit("".join(self.sentinels).encode())

        def read_piece(piece: Column) -> Column:
            buffer = F.when(
                piece["buffer"] == TEXT_BUFFER, to_utf8(text_col)
            ).otherwise(sentinels)
            return F.substring(buffer, piece["start"] + 1, piece["length"]).cast(
                "string"
            )

        return F.array_join(F.transform(pieces, read_piece), "")


def _find_boundaries(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the bytes that start a character, and the token boundary offsets, including both ends."""
    byte_values = np.frombuffer(body, np.uint8)
    is_char_start = byte_values & 0xC0 != 0x80
    is_letter = _IS_LETTER[byte_values]
    is_boundary = np.ones(len(body) + 1, bool)
    is_boundary[1:-1] = is_char_start[1:] & ~(is_letter[1:] & is_letter[:-1])
    return is_char_start, np.flatnonzero(is_boundary)
