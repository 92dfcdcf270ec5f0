"""The corpus pipeline end to end on a small data folder."""

import corpus_pipeline


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001)
    kept = pieces.select("doc_id").distinct().count()
    assert docs.count() / 2 < kept < docs.count()
    totals = pieces.groupBy("doc_id", "doc_tokens").sum("length").where("doc_tokens <> `sum(length)`")
    assert totals.count() == 0
