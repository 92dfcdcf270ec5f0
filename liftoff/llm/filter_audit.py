"""What each filter of a cleaning pipeline removes, in every order the filters could run in.

A document is known by the filters that it fails, so texts are read once and then only
counted. In a given order it goes at the first filter that it fails. The orders that start
with the same filters are neighbours in lexicographic order; so for each set of failed
filters, the orders that remove it at a certain step by a certain filter form a few
intervals of ranks. Counts are added where an interval starts and taken off where it ends;
a running total over the ranks then gives the figures of all orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from liftoff.session import materialize

_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of four filters on the text alone, by letter.

    A: under 200 words; B: under half of the words are distinct; C: over 3% of the
    characters are A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """``mask, step, first, end``: the ranks of orders of n filters in which a document that fails the mask's filters goes at a step."""
    found = []
    for mask in range(1, 1 << n):
        passed = [f for f in range(n) if not mask >> f & 1]
        for step in range(1, len(passed) + 2):
            for start in permutations(passed, step - 1):
                for last in (f for f in range(n) if mask >> f & 1):
                    left, rank = list(range(n)), 0
                    for i, f in enumerate((*start, last), 1):
                        rank += left.index(f) * factorial(n - i)
                        left.remove(f)
                    found.append((mask, step, rank, rank + factorial(n - step)))
    return found


def audit_orders(counts: DataFrame, filters: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Figures of every order of the filters, per part.

    ``counts`` has one or more rows per ``part`` and ``mask`` (bit i: fails filter i) with
    ``documents`` and further counts named in ``measures``. Returns ``part, filter_order,
    step`` and, for the filter at that step: ``kept`` after it, ``removed`` by it,
    ``redundant`` (fail it, but went earlier), ``unique_fails`` (fail nothing else),
    ``<measure>_lost`` among the removed, and ``shapley`` (what the filter removes, summed
    over all orders). A part has a row per order and step, zeros included; no rows give none.
    """
    spark, n = counts.sparkSession, len(filters)
    sums = ["documents", *measures]
    counts = counts.groupBy("part", "mask").agg(*[F.sum(c).cast("long").alias(c) for c in sums])

    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, end int")
    met = counts.join(F.broadcast(intervals), "mask")
    changes = met.select("part", "step", F.col("first").alias("rank"), *sums).unionByName(
        met.select("part", "step", F.col("end").alias("rank"), *[(-F.col(c)).alias(c) for c in sums])
    )
    names = [(rank, "".join(order), step, f) for rank, order in enumerate(permutations(filters)) for step, f in enumerate(order, 1)]
    orders = F.broadcast(spark.createDataFrame(names, "rank int, filter_order string, step int, filter string"))
    every = counts.select("part").distinct().crossJoin(orders.select("step", "rank"))  # a row per order and step
    changes = changes.unionByName(every.select("*", *[F.lit(0).cast("long").alias(c) for c in sums]))
    changes = changes.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in sums])
    upto = W.partitionBy("part", "step").orderBy("rank").rowsBetween(W.unboundedPreceding, 0)
    removed = changes.select("part", "step", "rank", *[F.sum(c).over(upto).alias(c) for c in sums]).join(orders, ["rank", "step"])

    fails = F.explode(F.array(*[
        F.struct(F.lit(f).alias("filter"), F.col("mask").bitwiseAND(1 << i).alias("bit"), (F.col("mask") == 1 << i).alias("only")) for i, f in enumerate(filters)
    ])).alias("f")
    by_filter = counts.select("part", "documents", fails).groupBy("part", "f.filter").agg(
        F.sum("documents").alias("total"),
        F.sum(F.when(F.col("f.bit") > 0, F.col("documents")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("f.only"), F.col("documents")).otherwise(0)).alias("unique_fails"),
    )
    gone = F.sum("documents").over(W.partitionBy("part", "rank").orderBy("step").rowsBetween(W.unboundedPreceding, 0))
    return removed.join(by_filter, ["part", "filter"]).select(
        "part", "filter_order", "step",
        (F.col("total") - gone).alias("kept"),
        F.col("documents").alias("removed"),
        (F.col("fails") - F.col("documents")).alias("redundant"),
        "unique_fails",
        *[F.col(m).alias(f"{m}_lost") for m in measures],
        F.sum("documents").over(W.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The four text filters and E, repeated texts, over ``doc_id, text, lang``; parts are the languages.

    E fails a text that a smaller ``doc_id`` has as well. A null text is an empty one, and a
    null language an empty name. Rows with the smallest id all pass E, so an exact repeat of
    a row counts like the row; a row without an id fails E if a row with one has its text.
    ``labels`` (``doc_id, quality, toxic``) tell which removed documents were good or toxic;
    unlabelled ones are neither, and of repeated labels the highest values count.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())]
    facts = materialize(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), sum(bits, F.lit(0)).alias("mask")
    ), "filter-facts")
    # Joined by id and text, copies of one text are spread over all tasks.
    first = facts.groupBy("text_key").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("text_key", "key")
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = facts.join(first, facts.doc_id.eqNullSafe(first.first_id) & (facts.text_key == first.key), "left").join(marks, "doc_id", "left")
    counts = marked.groupBy("part", (F.col("mask") + F.when(F.col("key").isNull(), 16).otherwise(0)).alias("mask")).agg(
        F.count("*").alias("documents"),
        F.count(F.when(F.col("quality") == 1, 1)).alias("good"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
    )
    return audit_orders(counts, "ABCDE", ["good", "toxic"])
