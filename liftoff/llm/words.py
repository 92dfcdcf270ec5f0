"""Vectorised word and shingle hashes of UTF-8 texts, for use inside tasks.

Words are runs of bytes other than the space and ``\\t\\n\\v\\f\\r``. Every word becomes one
64-bit hash, so later steps work on integer arrays. Buffers are handled in pieces cut
at white space: working memory follows the piece (or the longest word), not the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 21

_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(data: bytes) -> Iterator[bytes]:
    """The buffer in pieces of about PIECE_BYTES, cut before white space."""
    pos = 0
    while pos < len(data):
        cut = _SPACE.search(data, pos + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        yield data[pos:end] if pos or cut else data
        pos = end


def hash_words(data: bytes, lead: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset and hash of each word of a buffer, in order; with ``lead``, of its first bytes only."""
    starts, hashes, pos = [], [], 0
    for part in pieces(data):
        piece = np.frombuffer(part, np.uint8)
        edges = np.flatnonzero(np.diff(_IS_SPACE[piece], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        if lead:
            last = np.minimum(last, first + lead)
        up, down = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + pos)
        pos += len(part)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of a text's words.

    A text of fewer words than ``size`` has its whole sequence as the one shingle; a
    text without words has none.
    """
    return np.unique(windows(hashes, min(size, max(1, len(hashes)))))


def blocks(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes (null: empty) in lists of about BLOCK_BYTES, with the first one's index.

    ``lower`` lower-cases A-Z only.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        held.append(data.lower() if lower else data)
        size += len(data)
        if size >= BLOCK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def split_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The word hashes of each text."""
    starts, hashes = hash_words(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))
