"""A piece table (Crowley, 1998): text represented as a list of descriptors over immutable buffers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` bytes at offset ``start`` in the buffer with index ``buffer``."""

    buffer: int
    start: int
    length: int


@dataclass(frozen=True)
class PieceTable:
    """An immutable piece table. Edits share the original buffers, so their cost is independent of the text length."""

    buffers: Sequence[bytes]
    pieces: Sequence[Piece]

    def __len__(self) -> int:
        return sum(piece.length for piece in self.pieces)

    def cut(self, offset: int) -> PieceTable:
        """Split the last piece that contains ``offset``. Always adds exactly one piece, which may be empty."""
        if not 0 <= offset <= (start := len(self)) or not self.pieces:
            raise IndexError(f"offset {offset} lies outside the text")
        index = len(self.pieces) - 1
        while (start := start - self.pieces[index].length) > offset:
            index -= 1
        piece = self.pieces[index]
        split_at = offset - start
        parts = piece._replace(length=split_at), piece._replace(
            start=piece.start + split_at, length=piece.length - split_at
        )
        return replace(
            self, pieces=[*self.pieces[:index], *parts, *self.pieces[index + 1 :]]
        )

    def extended(self, pieces: Sequence[Piece]) -> PieceTable:
        return replace(self, pieces=[*self.pieces, *pieces])

    def arranged(self, indices: Sequence[int]) -> PieceTable:
        """Return a table of the pieces at ``indices``, in that order."""
        return replace(self, pieces=[self.pieces[index] for index in indices])

    def views(self) -> Iterator[memoryview]:
        """Return a zero-copy view of each piece's bytes."""
        return (
            memoryview(self.buffers[buffer])[start : start + length]
            for buffer, start, length in self.pieces
        )

    def sha256(self) -> str:
        """Return the text's SHA-256 hex digest, computed incrementally over the pieces."""
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


def invert_permutation(permutation: Sequence[int]) -> list[int]:
    """Return the inverse of ``permutation``."""
    return sorted(range(len(permutation)), key=permutation.__getitem__)
