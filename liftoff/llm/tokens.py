"""Memoised tokenisation with vocabulary files of the ``tokenizers`` library.

Both vocabularies cut a text into short pieces before they apply their merges, and the
cuts used here are cuts of theirs as well. So the tokens of a text are those of its
pieces, and each distinct piece needs to be tokenised once per worker.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

MEMO_PIECES = 1_200_000

# Marks that end a word without joining its letters.
_MARKS = ",.!?;:%$#&*|"
_LETTERS = re.compile("[A-Za-zß-öø-ÿ]+")


def _visible_bytes() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character: itself, or the next unused one from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_VISIBLE = _visible_bytes()


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Memo(dict):
    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def keep(self, piece, value):
        if len(self) >= MEMO_PIECES:
            self.clear()
        self[piece] = value
        return value

    def ids(self, text: str) -> list[int]:
        """Token ids of one piece; a plain word goes straight to the merges."""
        if _LETTERS.fullmatch(text, text[:1] == " "):
            return [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(_VISIBLE))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordIds(_Memo):
    """Ids (little-endian 32-bit, as bytes) of words, for a vocabulary that drops white space and lower-cases."""

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS.encode())
        if core != word and core and core[-1] in b"abcdefghijklmnopqrstuvwxyz":
            return self.keep(word, self[core] + self[word[len(core) :]])
        text = word.decode()
        plain = text.islower() or not _LETTERS.fullmatch(text)
        return self.keep(word, np.array(self.ids(text if plain else text.lower()), "<u4").tobytes())


class PieceCounts(_Memo):
    """Token counts of text between spaces, for a byte-level vocabulary that puts a space before its word.

    A piece that is empty or has white space at an end depends on what surrounds it;
    its count is UNSURE, which makes any sum with it negative.
    """

    UNSURE = -(1 << 50)

    def __missing__(self, piece: str) -> int:
        if piece == " " or piece[1:2].isspace() or piece[-1:].isspace():
            return self.keep(piece, self.UNSURE)
        core = piece.rstrip(_MARKS)
        if core != piece and core[-1:].isascii() and core[-1:].isalpha():
            return self.keep(piece, self[core] + len(self.ids(piece[len(core) :])))
        return self.keep(piece, len(self.ids(piece)))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        first, *rest = text.split(" ")
        total = sum(map(self.__getitem__, [" " + x for x in rest])) if rest else 0
        if total < 0 or not first or first[-1].isspace():
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return total + len(self.ids(first))
