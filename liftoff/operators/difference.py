"""What changed between two versions of a table that may hold repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from liftoff.operators.keys import row_hash, split_by_keys
from liftoff.session import materialize


def _differing_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ in number or checksum; halves of the hash, as their sums fit a long."""

    def signed(version: DataFrame, sign: int) -> DataFrame:
        hashed = version.select(key, row_hash(version).alias("_hash"))
        return hashed.select(key, F.lit(sign).alias("_rows"), (sign * F.col("_hash").bitwiseAND(0xFFFFFFFF)).alias("_low"), (sign * F.shiftright("_hash", 32)).alias("_high"))

    sums = signed(new, 1).unionByName(signed(old, -1)).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("_rows", "_low", "_high")])
    return sums.where("_rows <> 0 or _low <> 0 or _high <> 0").select(key)


def _with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is among the keys."""
    listed, _ = split_by_keys(rows, key, keys)
    return listed.join(keys.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def table_difference(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two versions with the same columns.

    Equal rows (null equals null) cancel one for one. Returns, per key with rows left over:
    ``change`` (``added`` if the old version lacks the key, ``removed`` if the new one does,
    else ``changed``), ``old_rows`` and ``new_rows`` (left over in each) and
    ``changed_columns``: for changed keys, the sorted names of columns whose set of values
    differs. Only the number of repeats differs where that is empty. The rows with a null
    key are compared like those of any other key.

    Each version's rows are first summed up per key as their number and a checksum that
    ignores their order. Whole rows are only compared for keys where these differ.
    """
    columns = old.columns
    new = new.select(columns)
    differing = materialize(_differing_keys(old, new, key), "differing-keys")
    old, new = (_with_keys(version, key, differing) for version in (old, new))
    # Distinct rows with their number in each version; stored, as they are read twice.
    both = old.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    rows = materialize(both.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")), "versions")
    keys = rows.groupBy(F.col(key).alias("_key")).agg(
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("old_rows"),
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("new_rows"),
        F.sum("_old").alias("_old_all"),
        F.sum("_new").alias("_new_all"),
    ).where("old_rows + new_rows > 0")
    change = F.when(F.col("_old_all") == 0, "added").when(F.col("_new_all") == 0, "removed").otherwise("changed")
    keys = keys.select("_key", change.alias("change"), "old_rows", "new_rows")

    def as_text(column: str) -> Column:
        value = F.col(column)
        return (value + 0.0 if isinstance(old.schema[column].dataType, (DoubleType, FloatType)) else value).cast("string")

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in columns if c != key]))
    touched = rows.join(keys.where("change = 'changed'").select("_key"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    seen = touched.select(F.col(key).alias("_of"), "_old", "_new", values.alias("v")).groupBy("_of", "v.column", "v.value").agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    differ = seen.where("(_old > 0) <> (_new > 0)").groupBy("_of").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    return keys.join(differ, F.col("_key").eqNullSafe(F.col("_of")), "left").select(
        F.col("_key").alias(key), "change", "old_rows", "new_rows", F.coalesce("columns", F.array().cast("array<string>")).alias("changed_columns")
    )
