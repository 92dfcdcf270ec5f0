"""The best documents for each of many queries, by words weighted for their rarity.

Documents are inverted once, in blocks: for every term of the queries, the documents of the
block that hold it. Within a block a query's short lists are summed into accumulators.
These then act as one more list with a known highest value, beside the long lists, and the
documents are gone through with skipping: lists that together cannot lift a document
into the results are only looked up for documents that another list proposes. The score to
beat carries over from block to block of a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from liftoff.session import materialize

TOP = 50
# Queries answered in one pass over the documents; documents and postings in one block.
PASS_QUERIES = 1_000
BLOCK_DOCS = 8_192
BLOCK_POSTINGS = 2_000_000
# Lists of up to this share of a block's documents are short.
SHORT_SHARE = 1 / 16

_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_BLOCK = "docs long, terms long, doc_ids binary, lengths binary, term_ids binary, counts binary, places binary, tfs binary"


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters and digits, A-Z in lower case, and of characters beyond ASCII. Null has none."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _invert(batches: Iterable[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``doc_id, text`` rows: for each term of the vocabulary, the places of its documents and its occurrences there."""
    ids, lengths, places, terms, tfs = [], [], [], [], []

    def block() -> pa.RecordBatch:
        term, place, tf = np.array(terms, np.int32), np.array(places, np.int32), np.array(tfs, np.int32)
        order = np.argsort(term, kind="stable")  # by term, then place
        used, counts = np.unique(term, return_counts=True)
        packed = [np.array(ids, np.int64), np.array(lengths, np.int64), used, counts.astype(np.int32), place[order], tf[order]]
        row = [pa.array([sum(n > 0 for n in lengths)]), pa.array([sum(lengths)]), *(pa.array([a.tobytes()], pa.binary()) for a in packed)]
        for column in (ids, lengths, places, terms, tfs):
            column.clear()
        return pa.record_batch(row, ["docs", "terms", "doc_ids", "lengths", "term_ids", "counts", "places", "tfs"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = terms_of(text.as_py())
            found = {vocabulary[w]: n for w, n in Counter(words).items() if w in vocabulary}
            places += [len(ids)] * len(found)
            terms += found.keys()
            tfs += found.values()
            ids.append(doc_id.as_py())
            lengths.append(len(words))
            if len(ids) >= BLOCK_DOCS or len(places) >= BLOCK_POSTINGS:
                yield block()
    if ids:
        yield block()


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, least: int, short: float = SHORT_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents of a block that reach ``least`` (at least 1).

    ``lists`` holds a query's terms as places of documents, ascending, and what the term
    adds to each one's score.
    """
    few = [x for x in lists if len(x[0]) <= short * n_docs]
    iterators = [x for x in lists if len(x[0]) > short * n_docs]
    if few:
        sums = np.zeros(n_docs, np.int64)
        for places, values in few:
            sums[places] += values
        places = np.flatnonzero(sums)
        iterators.append((places, sums[places]))
    iterators = sorted((x for x in iterators if len(x[0])), key=lambda x: x[1].max())
    highest = np.cumsum([x[1].max() for x in iterators])
    # Lists before this one reach too little even together, so they propose no documents.
    first = int(np.searchsorted(highest, least))
    scores = np.zeros(n_docs, np.int64)
    for places, values in iterators[first:]:
        scores[places] += values
    found = np.flatnonzero(scores)
    totals = scores[found]
    for i in range(first - 1, -1, -1):
        hopeful = totals + highest[i] >= least
        found, totals = found[hopeful], totals[hopeful]
        places, values = iterators[i]
        at = np.minimum(np.searchsorted(places, found), len(places) - 1)
        totals = totals + np.where(places[at] == found, values[at], 0)
    good = totals >= least
    return found[good], totals[good]


def _search(batches: Iterable[pa.RecordBatch], queries: list[list[int]], weights: np.ndarray, n: int, total: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task's blocks for each query: ``query, doc_id, score``."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
            used, counts = np.frombuffer(row["term_ids"], np.int32), np.frombuffer(row["counts"], np.int32)
            places, tfs = np.frombuffer(row["places"], np.int32), np.frombuffer(row["tfs"], np.int32).astype(np.int64)
            m = 50 + 50 * lengths * n // max(total, 1)
            values = np.repeat(weights[used], counts) * (1_000_000_000 * tfs // (1000 * tfs + 20 * m[places]))
            ends = np.cumsum(counts)
            lists = {t: (places[e - c : e], values[e - c : e]) for t, c, e in zip(used.tolist(), counts.tolist(), ends.tolist())}
            for q, terms in enumerate(queries):
                held, scores = best[q]
                least = int(scores[-1]) if len(scores) == top else 1
                found, sums = search_block([lists[t] for t in terms if t in lists], len(ids), least)
                if len(found):
                    held, scores = np.concatenate([held, ids[found]]), np.concatenate([scores, sums])
                    order = np.lexsort((held, -scores))[:top]
                    best[q] = held[order], scores[order]
    query = np.repeat(np.arange(len(queries), dtype=np.int32), [len(ids) for ids, _ in best])
    if len(query):
        ids, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.record_batch([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])


def _pass(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents for some queries, given as rows with ``item_id`` and ``texts``."""
    spark = docs.sparkSession
    words = [sorted({w for text in item.texts for w in terms_of(text)}) for item in items]
    vocabulary = {w: i for i, w in enumerate(sorted({w for query in words for w in query}))}
    queries = [[vocabulary[w] for w in query] for query in words]
    blocks = materialize(docs.select("doc_id", "text").mapInArrow(lambda batches: _invert(batches, vocabulary), _BLOCK), "postings")

    n, total = (x or 0 for x in blocks.agg(F.sum("docs"), F.sum("terms")).first())
    held = np.zeros(len(vocabulary), np.int64)
    count = "term int, df long"
    frequencies = blocks.select("term_ids", "counts").mapInArrow(_frequencies, count).groupBy("term").agg(F.sum("df").alias("df"))
    for term, df in frequencies.collect():  # as many rows as the queries have terms
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    return blocks.mapInArrow(lambda batches: _search(batches, queries, weights, n, total, top), "query int, doc_id long, score long")


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
            yield pa.record_batch([pa.array(np.frombuffer(row["term_ids"], np.int32)), pa.array(counts)], ["term", "df"])


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id long, text``) for each query (``item_id, text``).

    Returns ``item_id, rank`` (from 1), ``doc_id, score``, best first, equal scores by
    ascending ``doc_id``. A term adds its weight, which falls with the number of documents
    that hold it, times a share that grows with its occurrences and falls with the length of
    the document; all in whole numbers. Only scores above 0 count, so a query or text without
    terms (null, empty) has no rows. Rows with one ``item_id`` are one query; repeated
    documents rank as separate ones; other columns are ignored.
    """
    spark = docs.sparkSession
    queries = items.groupBy("item_id").agg(F.collect_set("text").alias("texts")).orderBy("item_id")
    kind = items.select("item_id").schema["item_id"].dataType.simpleString()
    found, part = None, []

    def answered() -> DataFrame:
        names = F.broadcast(spark.createDataFrame([(i, item.item_id) for i, item in enumerate(part)], f"query int, item_id {kind}"))
        result = _pass(docs, part, top).join(names, "query").drop("query")
        return result if found is None else found.unionByName(result)

    for item in queries.toLocalIterator():
        part.append(item)
        if len(part) == PASS_QUERIES:
            found, part = answered(), []
    if part or found is None:
        found = answered()
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
