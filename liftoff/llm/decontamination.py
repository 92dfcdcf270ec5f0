"""Benchmark passages inside training documents, by a prefix-filtered set join.

Every run of ten words of a benchmark item (or the whole of a shorter item) is a window
that no document should contain. A document can only contain a window if it has each of
the window's three-word shingles, so it is enough to look for one: the shingle that is
rarest in the documents. Where it occurs, its place in the window gives the only possible
start; the document must have room for the whole window there, and its words must then
equal the window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from liftoff.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows are sent to all tasks in parts of so many rows (about 100 bytes each).
PART_ROWS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    # lower() is the quick way, and right unless other letters have an upper case.
    lowered = F.when(text.rlike(r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _NO_WORD), "")


def _shingles(rows: DataFrame, words: str, size: int) -> DataFrame:
    """The rows with a hash of each shingle of a words column, and its position from 0."""
    shifted = [F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{i}") for i in range(size)]
    exploded = rows.select("*", F.posexplode(F.arrays_zip(*shifted)).alias("at", "shingle"))
    return exploded.where(F.col(f"shingle.w{size - 1}").isNotNull()).withColumn(
        "key", F.xxhash64(*[F.col(f"shingle.w{i}") for i in range(size)])
    ).drop("shingle")


def _windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``window`` (its words), and the size of the shingles that stand for it."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return (
        words.withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), WINDOW_WORDS).alias("window"))
        .distinct()
        .withColumn("size", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))
    )


def _anchored(docs: DataFrame, windows: DataFrame, size: int, n_parts: int) -> DataFrame:
    """The windows' rarest shingle: ``window, key, at`` (its place in the window)."""
    shingles = materialize(_shingles(windows.select("window").distinct(), "window", size), "window-shingles")
    keys = shingles.select("key").distinct()
    counts = None
    for part in range(n_parts):
        some = F.broadcast(keys.where(F.pmod("key", F.lit(n_parts)) == part))
        found = _shingles(docs.select("words"), "words", size).join(some, "key").groupBy("key").count()
        counts = found if counts is None else counts.unionByName(found)
    ranked = shingles.join(counts, "key", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    # A window with a shingle that no document has is in none.
    return ranked.groupBy("window").agg(F.min(F.struct("count", "key", "at")).alias("rarest")).where("rarest.count > 0").select(
        "window", F.col("rarest.key").alias("key"), F.col("rarest.at").alias("place")
    )


def _occurrences(docs: DataFrame, anchors: DataFrame, size: int, n_parts: int) -> DataFrame:
    """Where windows occur in documents: ``text_key, window, start``."""
    start, n = F.col("at") - F.col("place"), F.size("window")
    found = None
    for part in range(n_parts):
        some = F.broadcast(anchors.where(F.pmod("key", F.lit(n_parts)) == part))
        hits = (
            _shingles(docs, "words", size)
            .join(some, "key")
            .where((start >= 0) & (start + n <= F.size("words")))
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, n) == F.col("window"))
            .select("text_key", "window", start.alias("start"))
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def _text_key() -> Column:
    """Two hashes that stand for a text: equal texts have equal results."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), F.col("text")).alias("b")).alias("text_key")


def _occurring(docs: DataFrame, windows: DataFrame, part_rows: int) -> DataFrame:
    """Distinct ``text_key, window, start`` of all windows in ``text_key, words``."""
    found = docs.sparkSession.createDataFrame([], "text_key struct<a:long,b:long>, window array<string>, start int")
    for size, rows in sorted(windows.groupBy("size").count().collect()):  # at most three sizes
        n_parts = -(-rows * WINDOW_WORDS // part_rows)
        anchors = materialize(_anchored(docs, windows.where(F.col("size") == size), size, n_parts), "anchors")
        found = found.unionByName(_occurrences(docs, anchors, size, n_parts))
    return materialize(found.distinct(), "occurrences")


def find_contamination(docs: DataFrame, benchmark: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Which words of ``doc_id, text`` lie in windows of the benchmark's ``item_id, text``.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of any window) and ``items`` (ids, as sorted distinct strings, of the items
    with occurring windows). A null or empty text has no words; an item without words has
    no window. Repeated rows and ids keep a row each, repeated items count once, and an
    item without an id adds hits but no entry to ``items``. Other columns are ignored.
    """
    docs = docs.select("doc_id", _text_key(), words_of(F.col("text")).alias("words"))
    windows = materialize(_windows(benchmark), "windows")
    found = _occurring(docs, windows, part_rows)

    end = F.col("start") + F.size("window")
    before = F.max(end).over(W.partitionBy("text_key").orderBy("start", end).rowsBetween(W.unboundedPreceding, -1))
    fresh = F.greatest(end - F.greatest(F.col("start"), F.coalesce(before, F.lit(0))), F.lit(0))
    hits = found.withColumn("fresh", fresh).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    items = (
        found.select("text_key", "window").distinct()
        .join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return (
        docs.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
        .join(hits.join(items, "text_key"), "text_key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of a table with a ``text`` that hold no benchmark window, all columns unchanged."""
    words = docs.select(_text_key(), words_of(F.col("text")).alias("words"))
    found = _occurring(words, materialize(_windows(benchmark), "windows"), part_rows).select("text_key").distinct()
    return docs.join(found, _text_key() == found["text_key"], "left_anti")
