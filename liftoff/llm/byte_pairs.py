"""Byte-level BPE: texts to token ids, and ids back to bytes.

Spark cuts a text into words by a pattern. The ids of a word start as those of its bytes;
then the neighbours of the lowest rank are merged until none is left to merge. That is
done in Arrow batches: each worker merges a word once per batch at most and remembers
the words that it has seen. Texts are read once and never shuffled.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What counts as one word; merges never cross its ends.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a worker remembers; when there are more, it starts afresh.
KNOWN_WORDS = 300_000

# Above all ranks: two ids that are never merged.
_NO_RANK = 1 << 62
# Bytes from which on merging one place at a time would take too long.
_LONG_WORD = 200


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces of bytes and their ids from a file of lines ``<base64 piece> <id>``; a low id is merged early."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def merges(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """The two ids that each piece of several bytes is merged from, and its own.

    They are what merging the piece's bytes leaves before its own rank is reached. Raises
    ValueError for ranks that no learnt merges can have.
    """
    found = {}
    for piece, rank in ranks.items():
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 2:
            low, i = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if low >= rank:
                raise ValueError(f"no merges lead to the piece {piece!r}")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            found[ranks[parts[0]], ranks[parts[1]]] = rank
    return found


def _constant(value: object, kind: str) -> Column:
    """Plain data as a constant, which the optimizer reads once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), kind)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?U)" + PATTERN), F.lit(0))


def merge_word(word: bytes, byte_ids: list[int], pairs: dict[tuple[int, int], int]) -> list[int]:
    """The ids of one word."""
    ids = [byte_ids[b] for b in word]
    found = [pairs.get(pair, _NO_RANK) for pair in zip(ids, ids[1:])]
    while found and (low := min(found)) != _NO_RANK:
        if len(ids) > _LONG_WORD:  # all places of the pair at once, from left to right
            merged, i = [], 0
            while i < len(ids):
                joins = i < len(found) and found[i] == low
                merged.append(low if joins else ids[i])
                i += 2 if joins else 1
            ids = merged
            found = [pairs.get(pair, _NO_RANK) for pair in zip(ids, ids[1:])]
        else:
            i = found.index(low)
            ids[i : i + 2] = [low]
            del found[i]
            if i:
                found[i - 1] = pairs.get((ids[i - 1], low), _NO_RANK)
            if i < len(found):
                found[i] = pairs.get((low, ids[i + 1]), _NO_RANK)
    return ids


def _encoder(ranks: dict[bytes, int], known_words: int) -> Callable[[Column], Column]:
    """A function from the words of a text to its ids."""
    pairs, byte_ids = merges(ranks), [ranks[bytes([i])] for i in range(256)]

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, np.ndarray] = {}
        for texts in batches:
            words = texts.flatten().cast(pa.binary()).dictionary_encode()
            ids = []
            for word in words.dictionary.to_pylist():
                found = known.get(word)
                if found is None:
                    found = np.array(merge_word(word, byte_ids, pairs), np.int32)
                    if len(known) >= known_words:
                        known.clear()
                    known[word] = found
                ids.append(found)
            yield _laid_out(texts, words.indices.to_numpy(), ids)

    return F.arrow_udf(encode, "array<int>")


def _laid_out(texts: pa.ListArray, words: np.ndarray, ids: list[np.ndarray]) -> pa.ListArray:
    """The ids of each text's words one after another; ``words`` are places in ``ids``, those of all texts in a row."""
    sizes = np.array([len(x) for x in ids], np.int64)
    starts = np.cumsum(sizes) - sizes
    ends = np.concatenate([[0], np.cumsum(sizes[words])]).astype(np.int64)
    places = np.arange(ends[-1]) + np.repeat(starts[words] - ends[:-1], sizes[words])
    values = np.concatenate([*ids, np.zeros(0, np.int32)])[places]
    bounds = texts.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(ends[bounds - bounds[0]], pa.int32()), pa.array(values, pa.int32()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], known_words: int = KNOWN_WORDS) -> DataFrame:
    """The rows of a table with a ``text``, and its token ids as ``ids`` (a column of that name is replaced).

    A null or empty text has no ids. Repeated rows stay, all texts are encoded whole, and
    strings that other tokenizers treat as special are plain text.
    """
    return docs.withColumn("ids", _encoder(ranks, known_words)(_words(F.col("text"))))


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for: their pieces one after another. Null ids give null."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = _constant(pieces, "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def little_endian(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids as unsigned 32-bit integers, lowest byte first, in one binary value."""
    table = _constant([i.to_bytes(4, "little").hex() for i in range(max(ranks.values()) + 1)], "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
