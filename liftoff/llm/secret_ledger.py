"""Secret scans over all historical versions of files, through a ledger of scanned blobs.

A version's content is addressed by its SHA-256. The ledger, a Parquet folder, has a row
for every blob and rule version already scanned, with what was found. A run scans only
the pairs that the ledger lacks, each distinct blob once, adds them to the ledger, and
joins all findings back to every path and version that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if their group ``measured`` has ``min_length`` characters.

    A rule whose meaning changes gets a new ``version``, so that old blobs are scanned again.
    """

    kind: str
    pattern: str
    measured: int
    min_length: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

_SCHEMA = "blob string, kind string, version int, spans array<struct<start:long,end:long>>"


def _seen(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    wanted = F.lit(False)
    for rule in rules:
        wanted |= (F.col("kind") == rule.kind) & (F.col("version") == rule.version)
    return ledger.where(wanted)


def _pieces(rule: Rule) -> Column:
    """Per match, in order: the length of the text before it (from the last match) and the match."""
    found = F.regexp_extract_all("content", F.lit(rule.pattern), F.lit(0))
    gaps = F.split("content", rule.pattern, -1)
    both = F.transform(F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap")),
                       lambda x: F.struct(F.length(x["gap"]).alias("gap"), x["match"].alias("match")))
    return F.when(F.col("content").rlike(rule.pattern), both)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of distinct ``blob, content, done`` (kinds not to scan): a row per blob and scanned rule.

    Spans are character positions, end exclusive. Matches of a rule never overlap and are
    found from left to right; too short ones are dropped afterwards.
    """
    each = F.explode(F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.when(~F.array_contains("done", r.kind), _pieces(r)).alias("pieces"))
        for r in rules
    ]))
    pieces = (
        blobs.select("blob", "done", each.alias("rule"))
        .where(~F.array_contains("done", F.col("rule.kind")))
        .select("blob", "rule.kind", "rule.version", F.posexplode_outer("rule.pieces").alias("i", "piece"))
    )
    so_far = F.sum(F.length("piece.match") + F.col("piece.gap")).over(Window.partitionBy("blob", "kind").orderBy("i"))
    long_enough = F.lit(False)
    for rule in rules:
        value = F.regexp_extract("piece.match", rule.pattern, rule.measured)
        long_enough |= (F.col("kind") == rule.kind) & (F.length(value) >= rule.min_length)
    span = F.struct((F.col("end") - F.length("piece.match")).alias("start"), F.col("end"))
    return (
        pieces.withColumn("end", so_far)
        .groupBy("blob", "kind", "version")
        .agg(F.array_sort(F.collect_list(F.when(long_enough, span))).alias("spans"))
    )


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of ``path, content``, scanning only what the folder ``ledger`` lacks.

    Returns ``path, blob, findings``, one row per input row; ``findings`` has ``start``,
    ``rank`` (the rule's place in ``rules``), ``kind`` and ``end``, in that order. Null
    content counts as empty. Rows may repeat a path (its versions) or content; other
    columns are ignored. The ledger is created by the first run.
    """
    spark = versions.sparkSession
    versions = versions.select("path", F.coalesce("content", F.lit("")).alias("content")).withColumn("blob", F.sha2("content", 256))
    try:
        known = _seen(spark.read.schema(_SCHEMA).parquet(ledger), rules)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], _SCHEMA)
    done = known.groupBy("blob").agg(F.collect_set("kind").alias("done"))
    unseen = (
        versions.groupBy("blob").agg(F.first("content").alias("content"))
        .join(done, "blob", "left")
        .withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
        .where(F.size("done") < len(rules))
    )
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    rank = F.lit(None)
    for i, rule in enumerate(rules):
        rank = F.when(F.col("kind") == rule.kind, i).otherwise(rank)
    found = (
        _seen(spark.read.schema(_SCHEMA).parquet(ledger), rules)
        .where(F.size("spans") > 0)
        .select("blob", "kind", rank.alias("rank"), F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("span.start", "rank", "kind", "span.end"))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:long,rank:int,kind:string,end:long>>")
    return versions.select("path", "blob").join(found, "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """A table with a ``text`` whose secrets are replaced by ``mark``, other columns unchanged.

    Spans that overlap or touch become one mark.
    """
    versions = docs.select(F.lit(None).alias("path"), F.col("text").alias("content"))
    found = scan_versions(versions, ledger, rules).where(F.size("findings") > 0).groupBy("blob").agg(F.first("findings").alias("findings"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["end"] + 1, span["start"] - done["end"])
        text = F.when(span["start"] > done["end"], F.concat(done["text"], between, F.lit(mark)))
        text = text.when((span["start"] == 0) & (done["end"] == 0), F.lit(mark)).otherwise(done["text"])
        return F.struct(F.greatest(done["end"], span["end"].cast("int")).alias("end"), text.alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    cleaned = F.aggregate("findings", start, cut, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["end"] + 1, F.length("text"))))
    text = F.when(F.col("findings").isNull(), F.col("text")).otherwise(cleaned)
    joined = docs.join(found, F.sha2("text", 256) == found["blob"], "left")
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
