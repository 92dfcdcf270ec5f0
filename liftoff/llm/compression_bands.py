"""Quality rules on how well a text compresses.

Repetitive text compresses far better than prose, and encoded or random text hardly at
all. Each whole text and each fixed chunk of it is compressed with zstandard; the ratios
must lie in a band. Longer texts compress better, so the whole text's band depends on
its length. The lower limits lie between prose and random text, and depend on the script:
random Latin letters compress as well as prose in Chinese characters. Random letters of
other small alphabets, such as Cyrillic or kana, compress like prose and pass. The upper
limits are those of running prose. Licences and technical documentation repeat their terms
and lie up to 30% higher; ``slack`` raises the limits for corpora that should keep them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from liftoff.llm.words import blocks, split_hashes, windows

# Highest ratio of whole texts of so many bytes; between two sizes it rises with the
# logarithm of the size. The values lie just above what texts labelled as good reach.
WHOLE_MOST = [
    (250, 1.70), (420, 1.84), (600, 1.89), (840, 1.96), (1_180, 2.04), (1_670, 2.10), (2_370, 2.16), (3_350, 2.23), (4_730, 2.30),
    (6_690, 2.36), (11_300, 2.45), (22_600, 2.53), (45_000, 2.60), (250_000, 3.00),
]
# Lowest ratio, for texts of mostly one byte per character and for others.
WHOLE_LEAST_LATIN = [(0, 1.2), (500, 1.3), (1_000, 1.45), (2_000, 1.7), (4_000, 1.8), (16_000, 2.0)]
WHOLE_LEAST_OTHER = [(0, 1.05), (1_000, 1.3), (1_500, 1.36), (2_000, 1.42), (4_000, 1.5), (16_000, 1.7)]
LATIN_BYTES = 1.5
CHUNK_BYTES = 4_096
CHUNK_MOST = 2.33
CHUNK_LEAST_LATIN = 1.7
CHUNK_LEAST_OTHER = 1.45
# A text fails when more than this share of its chunks lies outside the chunk band.
CHUNK_SHARE = 0.25
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

_COLUMNS = {
    "doc_id": "long",
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "whole_ratio": "double",
    "odd_chunks": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    grams = windows(hashes, 3)
    order = np.sort(grams)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    starts = np.isin(grams, twice)
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[i : i + len(starts)] |= starts
    return int(covered.sum())


_MOST_SIZES, _MOST_RATIOS = np.log([size for size, _ in WHOLE_MOST]), [ratio for _, ratio in WHOLE_MOST]


def _limit(limits: list[tuple[int, float]], size: int) -> float:
    return next(limit for least, limit in reversed(limits) if size >= least)


def compression(data: bytes, compressor: zstandard.ZstdCompressor, slack: float = 1.0) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and whether both pass."""
    whole = len(data) / max(1, len(compressor.compress(data)))
    # The last chunk ends with the text, so that every byte is in a chunk; shorter texts have none.
    last = len(data) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    ratios = [len(part := data[i : i + CHUNK_BYTES]) / len(compressor.compress(part)) for i in starts]
    latin = len(data) < LATIN_BYTES * len(data.decode())
    whole_least, chunk_least = (WHOLE_LEAST_LATIN, CHUNK_LEAST_LATIN) if latin else (WHOLE_LEAST_OTHER, CHUNK_LEAST_OTHER)
    most = slack * np.interp(np.log(max(1, len(data))), _MOST_SIZES, _MOST_RATIOS)
    odd = sum(not chunk_least <= r <= slack * CHUNK_MOST for r in ratios) / max(1, len(ratios))
    return whole, odd, bool(_limit(whole_least, len(data)) <= whole <= most and odd <= CHUNK_SHARE)


def _word_failure(hashes: np.ndarray) -> tuple[int, bool]:
    """Repeated words, and whether the text is too short or repeats too much."""
    repeated = repeated_words(hashes)
    return repeated, len(hashes) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(hashes)


def _judge(batches: Iterable[pa.RecordBatch], slack: float) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for first, texts in blocks(batch["text"].to_pylist()):
            rows = []
            for doc_id, data, hashes in zip(ids[first:], texts, split_hashes(texts), strict=False):
                text = data.decode()
                lines = [line for line in text.split("\n") if line.strip(SPACES)]
                repeated, failed = _word_failure(hashes)
                whole, odd, passes = compression(data, compressor, slack)
                rows.append((
                    doc_id, len(hashes), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated, whole, odd, failed, passes and not failed,
                ))
            yield pa.RecordBatch.from_pydict(dict(zip(_COLUMNS, map(list, zip(*rows, strict=True)), strict=True)), _SCHEMA)


_SCHEMA = pa.schema([(c, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[t]) for c, t in _COLUMNS.items()])


def judge_quality(docs: DataFrame, slack: float = 1.0) -> DataFrame:
    """Word and line counts, compression ratios and the verdict ``kept`` for each row of ``doc_id, text``.

    Words are runs of characters other than the space and ``\\t\\n\\v\\f\\r``. ``n_repeat_words``
    counts words inside three-word windows that occur at least twice; ``base_failed`` says
    that a text has under 50 words or repeats over half of them. ``kept`` also asks for
    compression ratios within their bands. A null or empty text has no words and fails.
    Rows are independent, so repeated and null ids keep a row each; other columns are
    ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _judge(batches, slack), ", ".join(f"{c} {t}" for c, t in _COLUMNS.items()))


def keep_prose(docs: DataFrame, slack: float = 1.0) -> DataFrame:
    """The rows of a table with a ``text`` that judge_quality keeps, all columns unchanged."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            kept = []
            for _, texts in blocks(batch["text"].to_pylist()):
                kept += [not _word_failure(h)[1] and compression(t, compressor, slack)[2] for t, h in zip(texts, split_hashes(texts), strict=True)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
