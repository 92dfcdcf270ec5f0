"""Cross-entropy difference of documents between a target and a background model.

Both are models of word pairs over one shared vocabulary and are smoothed alike. A
document's score is its mean loss per token under the target model minus that under the
background model: the lower, the more it reads like the target. Tokens are words and the
end of the text. Every word and every pair counts, however rare. A text is scored by what
all others say: its own counts are taken off first, as it would else look familiar to any
model that has seen it.

The tables of words and pairs grow with the corpus, so no task holds them whole. Texts are
stored in blocks. Each block sends every distinct word and pair once, to the bucket of its
hash; the bucket adds up the counts of all blocks and answers each with the totals of what
it sent. So a common pair weighs no more than a rare one, and texts meet only the counts
they need. A block sends nothing to buckets that it has no word for, so what is exchanged
grows with the texts, however many blocks and buckets there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.words import split_hashes, windows
from liftoff.session import materialize

# Shares of a token's likelihood that come from the word alone, and of a word's from no count at all. They are the
# same in both models, whatever their sizes: else the smaller one would find all that is new the likelier.
ALONE = 0.4
UNSEEN = 0.1
# Text in a block, and text for which there is a bucket. A task needs about 25 times as much memory.
BLOCK_BYTES = 1 << 23
BUCKET_BYTES = 1 << 23
MIN_BUCKETS = 64
# The end of a text (also what comes before its first word) among the hashes of words.
END = np.uint64(0)
# The lowest bit of a key tells words from pairs.
_WORD = np.uint64(1)
# Stands between the texts of a block: no UTF-8 text has this byte.
_BREAK = b"\xff"


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers, compressed with bytes of the same rank side by side."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _in_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids (if there are any) and lower-cased texts of consecutive rows, about ``size`` bytes at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            ids.append(row.get("doc_id"))
            texts.append((row["text"] or "").encode().lower())
            held += len(texts[-1])
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
    if texts:
        yield ids, texts


def _keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place among them of each token and then of each pair, their counts, and tokens per text."""
    words = split_hashes(texts)
    lengths = np.array([len(w) + 1 if len(w) else 0 for w in words])
    tokens = np.full(lengths.sum(), END)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(lengths)[lengths > 0] - 1] = False
    tokens[inside] = np.concatenate(words)
    pairs = windows(np.append(END, tokens), 2)
    return *np.unique(np.concatenate([tokens | _WORD, pairs & ~_WORD]), return_inverse=True, return_counts=True), lengths


def _send(block: int | None, texts: list[bytes], in_target: np.ndarray, buckets: int) -> pa.Table:
    """A row for each bucket that has any of the keys: keys (as steps from one to the next) and their counts in both models.

    ``in_target`` has a 1 for each text of the target; the first row carries it along. Texts
    without a block are no part of the background.
    """
    keys, place, n, lengths = _keys(texts)
    wanted = np.bincount(place, np.tile(np.repeat(in_target, lengths), 2), len(keys))
    edges = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets))
    used = np.flatnonzero(np.diff(edges, prepend=0, append=len(keys)))

    def split(values: np.ndarray) -> list[np.ndarray]:
        parts = np.split(values, edges)
        return [parts[i] for i in used]

    return pa.Table.from_pydict(
        {
            "bucket": used, "block": [block] * len(used), "keys": [_pack(np.diff(k, prepend=END)) for k in split(keys)],
            "target": [_pack(c) for c in split(wanted)], "background": [_pack(c) for c in split(n * (block is not None))],
            "in_target": [np.packbits(in_target.astype(bool)).tobytes() if i == 0 else None for i in range(len(used))],
        },
        _SENT,
    )


_SENT = pa.schema([("bucket", pa.int64()), ("block", pa.int64())] + [(c, pa.binary()) for c in ("keys", "target", "background", "in_target")])


def _add_up(sent: pa.Table) -> pa.Table:
    """Answer each block of a bucket with the totals of its keys."""
    parts = [np.cumsum(_unpack(k), dtype=np.uint64) for k in sent["keys"].to_pylist()]
    blocks, ends = sent["block"].to_pylist(), np.cumsum([len(p) for p in parts])
    distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
    asked = sent.filter(sent["block"].is_valid())
    answer = {c: asked[c] for c in ("block", "bucket", "in_target")}
    for name in ("target", "background"):
        counts = np.bincount(place, np.concatenate([_unpack(x) for x in sent[name].to_pylist()]), len(distinct))
        answer[name] = pa.array([_pack(counts[p]) for b, p in zip(blocks, np.split(place, ends[:-1]), strict=True) if b is not None], pa.binary())
    return pa.table(answer)


def _own_counts(place: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each token, and then each pair, occurs in its own text."""
    own = np.empty(len(place), np.int32)
    ends = np.cumsum(np.tile(lengths, 2))
    for start, end in zip(ends - np.tile(lengths, 2), ends, strict=True):
        if end > start:
            _, inverse, counts = np.unique(place[start:end], return_inverse=True, return_counts=True)
            own[start:end] = counts[inverse]
    return own


def _score(block: pa.Table, answers: pa.Table, n_words: int, tokens: dict[str, int]) -> pa.Table:
    """Mean losses of a block's texts from the answers of all buckets, given the size of the vocabulary and of both models."""
    texts = zstandard.decompress(block["texts"][0].as_py()).split(_BREAK)
    _, place, _, lengths = _keys(texts)
    means = {name: np.zeros(len(texts)) for name in tokens}
    if len(place):
        answers = answers.sort_by("bucket")
        own, text = _own_counts(place, lengths), np.repeat(np.arange(len(texts)), lengths)
        in_target = np.unpackbits(np.frombuffer(answers["in_target"][0].as_py(), np.uint8), count=len(texts))
        for name, member in (("target", in_target), ("background", np.ones(len(texts), np.uint8))):
            others = np.concatenate([_unpack(x) for x in answers[name].to_pylist()])[place].astype(float)
            others -= own * np.tile(np.repeat(member, lengths), 2)
            single, pair = np.split(others, 2)
            before = np.roll(single, 1)
            last = np.cumsum(lengths)[lengths > 0] - 1
            before[last + 1 - lengths[lengths > 0]] = single[last]  # a text's end also stands before its first word
            total = np.repeat(tokens[name] - lengths * member, lengths)
            even = 1 / (n_words + 1)  # one more word stands for all that were never seen
            word = (1 - UNSEEN) * np.divide(single, total, out=np.full(len(single), even), where=total > 0) + UNSEEN * even
            likely = (1 - ALONE) * np.divide(pair, before, out=word.copy(), where=before > 0) + ALONE * word
            means[name] = np.bincount(text, -np.log(likely), len(texts)) / np.maximum(lengths, 1)
    return pa.Table.from_arrays(
        [pa.array(block["doc_ids"][0].as_py(), pa.int64()), pa.array(lengths, pa.int64()), pa.array(means["target"]), pa.array(means["background"])],
        ["doc_id", "n_tokens", "target_loss", "background_loss"],
    )


def _in_stored_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Store ``doc_id, text`` in blocks, with the tokens of each text and the distinct words of the block."""

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_in_blocks(batches, block_bytes)):
            words = split_hashes(texts)
            lengths = [len(w) + 1 if len(w) else 0 for w in words]
            distinct = np.unique(np.concatenate([np.full(int(any(lengths)), END), *words]) | _WORD)
            columns = [[first + number], [ids], [lengths], [sum(map(len, texts))], [_pack(distinct)], [zstandard.compress(_BREAK.join(texts))]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STORED, strict=True)], schema=_STORED)

    return materialize(rows.mapInArrow(store, "block long, doc_ids array<long>, lengths array<long>, size long, words binary, texts binary"), "blocks")


_STORED = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("size", pa.int64()), ("words", pa.binary()), ("texts", pa.binary())]
)


def _spell_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each block, a row each."""
    for batch in batches:
        for words in batch["words"].to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(_unpack(words).view("<i8"))], ["word"])


def score_documents(docs: DataFrame, target: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score each row of ``doc_id, text`` by models of the texts of ``target`` and of ``docs``.

    ``target`` has a ``text`` column, or else the ``doc_id`` of those rows of ``docs`` that are
    the target, which saves moving their texts.

    A text's own counts are left out of the background, and of the target if it was named by
    its id. Texts given as such are taken to be no part of ``docs``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``target_loss``,
    ``background_loss`` (both mean nats per token) and ``difference``. A-Z are lower-cased. A
    text that is null or has no words has no tokens and zeros. With an empty target its
    model is uniform. Rows that repeat an id, or have none, keep a row each; other columns
    are ignored. Tasks work on about ``block_bytes`` of text at a time, which does not
    change the scores.
    """
    apart = "text" in target.columns
    stored = _in_stored_blocks(docs.select("doc_id", "text"), block_bytes)
    places = stored.select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("place", "text"))
    places = places.select("of_block", "place", F.col("text.doc_ids").alias("doc_id"), F.col("text.lengths").alias("length"))
    chosen = places.where(F.lit(False)) if apart else places.join(target.select("doc_id"), "doc_id", "left_semi")
    given = _in_stored_blocks(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), block_bytes) if apart else stored.where(F.lit(False))

    in_all = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x))
    size, background = stored.agg(F.sum("size"), in_all).first()
    wanted = (given.agg(in_all) if apart else chosen.agg(F.sum("length"))).first()[0]
    tokens = {"target": wanted or 0, "background": background or 0}
    n_words = stored.select("words").unionByName(given.select("words")).mapInArrow(_spell_out, "word long").distinct().count()
    buckets = max(MIN_BUCKETS, (size or 0) // BUCKET_BYTES)

    def send(block: pa.Table, members: pa.Table) -> pa.Table:
        texts = zstandard.decompress(block["texts"][0].as_py()).split(_BREAK)
        in_target = np.zeros(len(texts), np.int64)
        in_target[members["place"].to_numpy()] = 1
        return _send(block["block"][0].as_py(), texts, in_target, buckets)

    def send_given(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["texts"]:
                texts = zstandard.decompress(packed.as_py()).split(_BREAK)
                yield from _send(None, texts, np.ones(len(texts), np.int64), buckets).to_batches()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(block, answers, n_words, tokens)

    schema = "bucket long, block long, keys binary, target binary, background binary, in_target binary"
    texts = stored.select("block", "doc_ids", "texts")
    # Both groupings of the stored blocks are alike, so Spark moves the texts once.
    sent = texts.groupBy("block").cogroup(chosen.select("of_block", "place").groupBy("of_block")).applyInArrow(send, schema)
    if apart:
        sent = sent.unionByName(given.select("texts").mapInArrow(send_given, schema))
    answers = sent.groupBy("bucket").applyInArrow(_add_up, "block long, bucket long, in_target binary, target binary, background binary")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
