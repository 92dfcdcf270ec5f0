"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Between stages the documents
are stored, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.compression_bands import keep_prose
from liftoff.llm.decontamination import drop_contaminated
from liftoff.llm.near_duplicates import keep_first
from liftoff.llm.secret_ledger import redact_secrets
from liftoff.llm.sequence_packing import pack_documents
from liftoff.session import scratch_path
from liftoff.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return keep_prose(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark and keep the character count right."""
    clean = redact_secrets(docs, scratch_path(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed sequences' pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
