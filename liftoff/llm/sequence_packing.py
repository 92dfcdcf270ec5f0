"""Packing of tokenised documents into training sequences under several limits.

Each sequence has limits on tokens, on segments (pieces of documents) and on tokens that
bear loss. Every partition packs its own documents from a small pool: the next piece is
the one whose demands have the largest dot product with what the sequence has left.
Every piece is one segment, so that limit ends a sequence but favours no piece, and
without prompts the largest piece that fits comes next. When no whole piece
fits, one is cut to fill the rest. Documents longer than a sequence are cut first. What a
partition has left at its end goes to sequences whose lengths are powers of two, as does a
sequence that another limit ends early: those lengths need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftoff.llm.tokens import WordIds, tokenizer_json
from liftoff.llm.words import pieces

POOL = 512
# Share of a sequence that may stay empty before it is cut to a power of two.
PADDING = 1 / 64
ROWS_OUT = 2_000
_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


@dataclass
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class _Pool:
    """Pieces that wait for a sequence: (doc_id, start, ids, doc_tokens, prompt) and their demands."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.items: list[tuple] = []
        self.demand = np.zeros((0, 2), np.int64)

    @property
    def tokens(self) -> int:
        return int(self.demand[:, 0].sum())

    def add(self, items: list[tuple]) -> None:
        self.items += items
        self.demand = np.concatenate([self.demand, np.array([self.needs(x) for x in items], np.int64).reshape(-1, 2)])

    @staticmethod
    def needs(item: tuple) -> tuple[int, int]:
        """Tokens of a piece, and those after its document's prompt."""
        length = len(item[2]) // 4
        return length, min(length, max(0, item[1] + length - item[4]))

    def fill(self, tokens: int) -> list[tuple]:
        """Take out the pieces of one sequence of at most ``tokens``."""
        left = np.array([tokens, self.limits.loss_tokens])
        most = np.array([self.limits.tokens, self.limits.loss_tokens])
        open_, taken = np.ones(len(self.items), bool), []
        rest: list[tuple] = []
        for _ in range(self.limits.segments):
            fits = np.flatnonzero(open_ & (self.demand <= left).all(1))
            if len(fits):
                pick = int(fits[((self.demand[fits] / most) @ (left / most)).argmax()])
                taken.append(self.items[pick])
                left = left - self.demand[pick]
            else:
                waiting = np.flatnonzero(open_)
                if not len(waiting) or not left[0]:
                    break
                pick = int(waiting[self.demand[waiting, 0].argmax()])
                doc, start, ids, total, prompt = self.items[pick]
                size = int(min(left[0], max(0, prompt - start) + left[1], len(ids) // 4))
                if not size:
                    break
                taken.append((doc, start, ids[: 4 * size], total, prompt))
                left = left - self.needs(taken[-1])
                rest.append((doc, start + size, ids[4 * size :], total, prompt))
            open_[pick] = False
        if left[0] > PADDING * tokens and taken:
            taken, spare = _cut(taken, 1 << (int(tokens - left[0]).bit_length() - 1))
            rest += spare
        self.items = [x for x, o in zip(self.items, open_, strict=True) if o]
        self.demand = self.demand[open_]
        self.add([x for x in rest if x[2]])
        return taken


def _cut(sequence: list[tuple], tokens: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``tokens`` tokens of a sequence, and the pieces beyond them."""
    kept, spare = [], []
    for doc, start, ids, total, prompt in sequence:
        size = min(tokens, len(ids) // 4)
        kept.append((doc, start, ids[: 4 * size], total, prompt))
        spare.append((doc, start + size, ids[4 * size :], total, prompt))
        tokens -= size
    return [x for x in kept if x[2]], [x for x in spare if x[2]]


def pack_pieces(docs: Iterable[tuple[int | None, bytes, int]], limits: Limits) -> Iterator[list[tuple]]:
    """Sequences (lists of pieces) of documents given as (doc_id, ids as bytes, prompt tokens)."""
    pool = _Pool(limits)
    fresh: list[tuple] = []
    for doc, ids, prompt in docs:
        total = len(ids) // 4
        fresh += [(doc, s, ids[4 * s : 4 * (s + limits.tokens)], total, prompt) for s in range(0, total, limits.tokens)]
        if len(fresh) >= POOL // 2:
            pool.add(fresh)
            fresh = []
            while len(pool.items) > POOL // 2 and pool.tokens >= limits.tokens:
                yield pool.fill(limits.tokens)
    pool.add(fresh)
    while waiting := pool.tokens:
        yield pool.fill(min(limits.tokens, 1 << (waiting.bit_length() - 1)))


def pack_documents(
    docs: DataFrame,
    vocabulary: str = "word_bpe_49k.json",
    folder: str | None = None,
    end_id: int = 2,
    limits: Limits | None = None,
) -> DataFrame:
    """Tokenise ``doc_id, text`` and place every token, and ``end_id`` after each document, in a sequence.

    Returns a row per piece: ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence and
    ``ids`` (little-endian unsigned 32-bit). An optional column ``prompt_tokens`` says how
    many first tokens of a document bear no loss (null or absent: none). The vocabulary
    must be one that drops white space and lower-cases. A null or empty text is a
    document of the end token alone. Rows that repeat an id, or have none, are packed each
    on their own. Other columns are ignored; an empty table gives an empty result.
    """
    limits = limits or Limits()
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json(vocabulary, folder))
    end = np.array([end_id], "<u4").tobytes()
    prompt = F.coalesce(F.col("prompt_tokens"), F.lit(0)) if "prompt_tokens" in docs.columns else F.lit(0)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordIds(Tokenizer.from_str(shipped.value))

        def encoded() -> Iterator[tuple[int | None, bytes, int]]:
            for batch in batches:
                for doc, value, first in zip(batch["doc_id"].to_pylist(), batch["text"], batch["prompt"].to_pylist(), strict=True):
                    data = (value.as_py() or "").encode()
                    if b"<|" not in data:  # special strings are told apart by case
                        data = data.lower()
                    yield doc, b"".join([b"".join(map(memo.__getitem__, part.split())) for part in pieces(data)] + [end]), first

        first_id = TaskContext.get().partitionId() << 40
        rows: list[dict] = []
        for number, sequence in enumerate(pack_pieces(encoded(), limits)):
            offset = 0
            for doc, start, ids, total, _ in sequence:
                length = len(ids) // 4
                rows.append({"doc_id": doc, "start": start, "length": length, "doc_tokens": total, "sequence_id": first_id + number, "offset": offset, "ids": ids})
                offset += length
            if len(rows) >= ROWS_OUT:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return docs.select("doc_id", "text", prompt.cast("long").alias("prompt")).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
