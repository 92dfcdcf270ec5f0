"""Names that differ in one or two characters, without comparing every pair.

Two names are within two edits of each other only if deleting at most two characters from
each can give the same text. Names are indexed by all such shortened spellings and joined
on them. Long names have too many: of three pieces of such a name, two edits leave one
unchanged and at most two places away, so long names are joined on pieces. Every pair
found is then compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftoff.functions.text import fold_text
from liftoff.session import materialize

MAX_EDITS = 2
# Names up to this length are indexed by shortened spellings.
SHORT_NAME = 40


def name_uses(columns: Sequence[DataFrame]) -> DataFrame:
    """``name, uses`` over tables of one text column each: folded names and how many rows hold them. Null and blank ones are dropped."""
    counts = [c.toDF("name").groupBy("name").count() for c in columns]
    every = reduce(DataFrame.unionByName, counts).select(fold_text(F.col("name")).alias("name"), "count")
    return every.where("name <> ''").groupBy("name").agg(F.sum("count").alias("uses"))


def _without_one(text: Column) -> Column:
    """The text with each one of its characters left out."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(text: Column) -> Column:
    """The text and all that deleting one or two characters leaves."""
    once = F.array_distinct(_without_one(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def _piece(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """A third of a name of the given length, looked for in ``text`` some places away."""
    start, end = F.floor(length * number / 3), F.floor(length * (number + 1) / 3)
    at = (start + shift).cast("int")
    return F.when((at >= 0) & (at + end - start <= F.length(text)), F.struct(length.alias("length"), number.alias("number"), F.substring(text, at + 1, (end - start).cast("int")).alias("piece")))


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def close_names(names: DataFrame) -> DataFrame:
    """``name_a, name_b, distance`` of every pair of distinct names at distance 1 or 2.

    The distance counts insertions, deletions and replacements of single characters.
    ``name_a`` comes first by code point. ``names`` has distinct values of ``name``.
    """
    # A pair has both names up to the limit, or both from a little below it.
    short = names.where(F.length("name") <= SHORT_NAME).select("name", F.explode(_shortened(F.col("name"))).alias("key"))
    pairs = short.toDF("name_a", "key").join(short.toDF("name_b", "key"), "key").where("name_a < name_b").select("name_a", "name_b")

    long = names.where(F.length("name") > SHORT_NAME - MAX_EDITS)
    thirds = long.withColumn("number", _numbers(0, 2))
    indexed = thirds.select(F.col("name").alias("x"), _piece(F.col("name"), F.length("name"), F.col("number"), F.lit(0)).alias("key"))
    shifts = thirds.withColumn("shift", _numbers(-MAX_EDITS, MAX_EDITS)).withColumn("longer", _numbers(-MAX_EDITS, MAX_EDITS))
    probes = shifts.select(F.col("name").alias("y"), _piece(F.col("name"), F.length("name") + F.col("longer"), F.col("number"), F.col("shift")).alias("key"))
    far = indexed.join(probes, "key").where("x <> y").select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"))

    distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    return pairs.unionByName(far).distinct().withColumn("distance", distance).where("distance > 0")


def organisation_matches(columns: Sequence[DataFrame]) -> DataFrame:
    """Pairs of close names among several text columns, with how often each name is used."""
    uses = materialize(name_uses(columns), "name-uses")
    pairs = close_names(uses.select("name"))
    return (
        pairs.join(uses.toDF("name_a", "uses_a"), "name_a").join(uses.toDF("name_b", "uses_b"), "name_b")
        .select("name_a", "name_b", "distance", "uses_a", "uses_b")
    )
