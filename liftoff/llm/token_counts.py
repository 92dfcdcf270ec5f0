"""Exact token counts of whole texts, huge ones by overlapping chunks.

A byte-level vocabulary first cuts a text from left to right into words, each cut
depending only on what follows the one before. A huge text is encoded in chunks that
overlap. A word start that both chunks of an overlap have is a true one: the left chunk
reached it from a true start, and from there on the right chunk must cut as the whole
text is cut. The chunks are spliced there. Without a common start the overlap is
widened, and a chunk without any inner start (one endless word) is enlarged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftoff.llm.tokens import PieceCounts, tokenizer_json

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class _Chunk:
    """Token starts and word starts of text[start:end], as positions in the whole text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, size: int):
        self.start, self.end = start, min(len(text), start + size)
        encoded = tokenizer.encode(text[start : self.end], add_special_tokens=False)
        self.tokens = np.array([o[0] for o in encoded.offsets], np.int64) + start
        words = np.array([-1 if w is None else w for w in encoded.word_ids], np.int64)
        self.words = self.tokens[np.flatnonzero(np.diff(words, prepend=-2))]

    def between(self, low: int, high: int) -> int:
        """Tokens of the words that start in [low, high); both are word starts."""
        return int(np.searchsorted(self.tokens, high) - np.searchsorted(self.tokens, low))


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, never encoding more than a chunk (or its longest word) at once."""
    specials = tokenizer.get_added_tokens_decoder().values()
    margin = max([len(t.content) for t in specials], default=0) + 2
    total, done = 0, 0
    left = _Chunk(tokenizer, text, 0, chunk)
    while left.end < len(text):
        stable = left.words[(left.words > done) & (left.words <= left.end - margin)]
        width, common = overlap, np.zeros(0, np.int64)
        while not len(common) and len(stable):
            start = max(done, left.end - width)
            right = _Chunk(tokenizer, text, start, chunk + width)
            common = np.intersect1d(stable, right.words)
            if start == done:
                break
            width *= 2
        if len(common):
            total += left.between(done, common[-1])
            left, done = right, int(common[-1])
        else:
            left = _Chunk(tokenizer, text, done, 2 * (left.end - done))
    return total + left.between(done, len(text) + 1)


def count_tokens(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None, limit: int = 512) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each row of ``doc_id, text``.

    The vocabulary must be a byte-level one that keeps white space. Counts are those of
    the ``tokenizers`` library without added special tokens; special strings inside a
    text count as one token. A null or empty text has no tokens. Rows are independent,
    so repeated and null ids keep a row each. Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json(vocabulary, folder))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shipped.value)
        memo = PieceCounts(tokenizer)
        for batch in batches:
            counts = []
            for value in batch["text"]:
                text = value.as_py() or ""
                counts.append(memo.count(text) if len(text) <= CHUNK_CHARS else count_by_chunks(tokenizer, text))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", "text", n_bytes).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
