"""Tokenize texts piece by piece, so that repeated pieces cost a lookup."""

from __future__ import annotations

from collections.abc import Callable


class Pieces(dict):
    """Results of ``encode`` for the pieces of text between two spaces.

    ``encode`` turns text into bytes and must split it with a pattern whose
    matches never reach from a visible character into a space, as byte-level
    BPE does. A piece that ends in a visible character is then encoded alike
    in every text. At most ``limit`` pieces are remembered.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 500_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise KeyError(piece)
        if len(self) >= self.limit:
            self.clear()
        self[piece] = found = self.encode(" " + piece)
        return found

    def read(self, text: str) -> bytes:
        """The same bytes as ``encode(text)``."""
        parts = text.split(" ")
        if len(parts) < 3 or not parts[0] or parts[0][-1].isspace():
            return self.encode(text)
        try:
            inner = b"".join(map(self.__getitem__, parts[1:-1]))
        except KeyError:  # white space before a space: only the whole text tells
            return self.encode(text)
        return self.encode(parts[0]) + inner + self.encode(" " + parts[-1])
