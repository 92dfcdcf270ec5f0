"""Named queries over a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.byte_pairs import decode_ids, encode_texts, little_endian, read_ranks, vocabulary_path
from liftoff.llm.capture_archive import capture_index, write_archives
from liftoff.llm.compression_bands import judge_quality
from liftoff.llm.decontamination import find_contamination
from liftoff.llm.domain_scoring import score_documents
from liftoff.llm.filter_audit import audit_text_filters
from liftoff.llm.near_duplicates import near_duplicates
from liftoff.llm.ranked_search import search_documents
from liftoff.llm.secret_ledger import scan_versions
from liftoff.llm.sequence_packing import pack_documents
from liftoff.llm.token_counts import count_tokens
from liftoff.llm.toxicity import held_out, labelled_texts, score_toxicity, train_toxicity
from liftoff.llm.url_filter import LABELLED_URLS, filter_urls, train_url_model
from liftoff.session import scratch_path
from liftoff.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like prose, by word counts, repetition and compression ratios."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a short context of 512."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, by its words."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every order, per language."""
    return audit_text_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian(F.col("ids"), ranks), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of how many words."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and all spans."""
    versions = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = scan_versions(versions, scratch_path(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each to keep."""
    grouped = near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), "first").alias("kept"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, read back through their merged index."""
    path = scratch_path(spark, "captures")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "place"
    )


# Crawl rules by host and path; the longest that fits decides.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, by rule or else by the URL model."""
    weights = train_url_model(spark.createDataFrame(LABELLED_URLS, "url string, label int"))
    return filter_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES, weights)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    weights = train_toxicity(labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like those labelled as good than like the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    # Labels grow with the corpus, so few are joined the same way as many: by shuffling both sides.
    return score_documents(docs, good.hint("merge"))
