"""Ranked search, the filter audit and byte-pair encoding against plain versions, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from liftoff.llm import ranked_search
from liftoff.llm.byte_pairs import PATTERN, decode_ids, encode_texts, little_endian, merges, read_ranks, vocabulary_path
from liftoff.llm.filter_audit import audit_text_filters
from liftoff.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, top):
    words = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n, total = sum(bool(c) for _, c in words), sum(sum(c.values()) for _, c in words)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in words:
            m, score = 50 + 50 * sum(counts.values()) * n // max(total, 1), 0
            for term in set(TERM.findall((text or "").translate(LOWER))):
                if counts[term]:
                    df = sum(term in c for _, c in words)
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return found


def test_search(spark, monkeypatch):
    rng = random.Random(3)
    common, rare = ["the", "É", "b2"], [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(common, k=8) + rng.choices(rare, k=rng.randrange(6)))) for i in range(300)]
    docs += [(i + 1000, "The w1! w1-w2") for i in range(40)] + [(1000, "The w1! w1-w2"), (2000, None), (2001, ""), (2002, "?!"), (2003, "w3 " * 5000)]
    items = [(1, "the w1 w2 W2"), (2, "w3 É b2 THE w9"), (3, None), (4, "absent"), (5, "the É b2")]
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 20)
    monkeypatch.setattr(ranked_search, "PASS_QUERIES", 2)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit(1)).repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = [tuple(r) for r in search_documents(table, queries, 10).orderBy("item_id", "rank").collect()]
    assert got == plain_search(docs, items, 10)
    assert search_documents(table.limit(0), queries).count() == search_documents(table, queries.limit(0)).count() == 0


def test_skipping_keeps_every_document_that_counts():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lists = [(np.flatnonzero(rng.random(50) < share), share) for share in rng.random(6)]
        lists = [(places, rng.integers(1, 20, len(places))) for places, _ in lists]
        sums, least = np.zeros(50, int), int(rng.integers(1, 60))
        for places, values in lists:
            sums[places] += values
        places, scores = ranked_search.search_block(lists, 50, least, short=0.3)
        assert places.tolist() == np.flatnonzero(sums >= least).tolist() and scores.tolist() == sums[places].tolist()


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text))
    return {f for f, fails in zip("ABCD", tests) if fails}


def test_filter_audit(spark):
    varied = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", "short", varied, varied, varied, varied + " #", "same " * 300, "SAME " * 300, "LOUD " * 300 + "|", varied.upper(), "short"]
    docs = [(i, t, lang) for i, t in enumerate(texts) for lang in ["en" if i % 3 else None]] + [(2, "short", "en")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(9)] + [(3, 1, 0), (4, None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit_text_filters(table, marks).collect()}

    rows = defaultdict(list)
    for i, text, lang in docs:
        fails = failed(text or "") | ({"E"} if any((t or "") == (text or "") and j < i for j, t, _ in docs) else set())
        rows[lang or ""].append((fails, i < 9 and i % 2 == 1, i < 9 and i % 5 == 0))
    assert len(got) == 600 * len(rows)
    for part, documents in rows.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = documents
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                r = got[part, "".join(order), step]
                every = sum(f in d[0] for d in documents)
                assert (r.kept, r.removed, r.redundant, r.unique_fails) == (len(left), len(gone), every - len(gone), sum(d[0] == {f} for d in documents))
                assert (r.good_lost, r.toxic_lost) == (sum(d[1] for d in gone), sum(d[2] for d in gone))
                shapley[f] += len(gone)
        assert all(r.shapley == shapley[r.filter_order[r.step - 1]] for key, r in got.items() if key[0] == part)
    assert audit_text_filters(table.limit(0), marks.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


def test_byte_pairs(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    pieces = ["a", "É", "'s", "don't", "  ", "\n", "\t", "12", "!", "<|endoftext|>", "中文字", "é", "　", "\x1c", "\x01", "\x02", "🙂", " Überwasser", "qzx"]
    texts = [None, "", " ", *("".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(150))]
    texts += ["a" * 100_000, "endless" * 2_000, "".join(rng.choices("etaoinsh", k=700)), "some words " * 20_000]
    docs = spark.createDataFrame([(i % 100, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for known in (0, 50):
        encoded = encode_texts(docs, ranks, known_words=known)
        rows = encoded.select("text", "ids", little_endian(F.col("ids"), ranks).alias("packed"), decode_ids(F.col("ids"), ranks).alias("back")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.ids == library.encode_ordinary(r.text or "")
            assert np.frombuffer(r.packed, "<u4").tolist() == r.ids and bytes(r.back).decode() == (r.text or "")
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_encoding_reads_no_texts_beforehand(spark, ranks):
    spark.sparkContext.setJobGroup("encode", "no job expected")
    try:
        encode_texts(spark.range(5).select(F.concat(F.lit("zqxword"), "id").alias("text")), ranks)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("encode")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merges_need_learnt_ranks():
    assert merges({b"a": 0, b"b": 1, b"ab": 2, b"aba": 3}) == {(0, 1): 2, (2, 0): 3}
    with pytest.raises(ValueError):
        merges({b"a": 0, b"b": 1, b"aba": 2})
