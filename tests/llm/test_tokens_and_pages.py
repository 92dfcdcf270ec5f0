"""Token counts and packing against the tokenizer itself; archives and URL rules on made-up pages."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftoff.llm.capture_archive import capture_index, merge_runs, url_key, write_archives
from liftoff.llm.sequence_packing import Limits, pack_documents, pack_pieces
from liftoff.llm.token_counts import count_by_chunks, count_tokens
from liftoff.llm.tokens import tokenizer_json
from liftoff.llm.url_filter import LABELLED_URLS, filter_urls, train_url_model

PIECES = [
    "a", "B", "é", "É", "'s", "don't", "  ", "   ", "\n", " ", "\n\n", "\t", "12", "!", "<|endoftext|>", "<|ENDOFTEXT|>", ".,", "“", "中文", "e\u0301",
    "\u3000", "\x1c", "İ", "ΟΣ", "🙂", "x" * 50, "\r\n", "|", " word,",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [None, "", *("".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(400)), "some words " * 20_000, "endless" * 10_000]


def test_token_counts(spark, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i % 300, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    want = sorted((i % 300, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert sorted(tuple(r)[:3] for r in count_tokens(docs).collect()) == want
    assert count_tokens(docs.limit(0)).count() == 0
    for text in texts[2:200]:  # tiny chunks, so that overlaps fail to align and must widen
        assert count_by_chunks(tokenizer, text, 40, 4) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing(spark, texts, limits):
    tokenizer = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t, i % 30) for i, t in enumerate(texts[:300])], "doc_id long, text string, prompt_tokens long")
    pieces = pack_documents(docs, limits=limits).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for i, text in enumerate(texts[:300]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        parts = sorted(documents[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in parts) == ids and all(p.doc_tokens == len(ids) // 4 for p in parts)
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        loss = sum(min(p.length, max(0, p.start + p.length - p.doc_id % 30)) for p in parts)
        assert sum(p.length for p in parts) <= limits.tokens and len(parts) <= limits.segments and loss <= limits.loss_tokens
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [Limits(), Limits(loss_tokens=1_500), Limits(segments=3)])
def test_other_limits_leave_little_padding(limits):
    """Forty thousand texts of five tokens, the first two of them a prompt, and some longer ones."""
    docs = [(i, np.arange(5 if i % 100 else 700, dtype="<u4").tobytes(), 2) for i in range(40_000)]
    lengths = [sum(len(piece[2]) // 4 for piece in sequence) for sequence in pack_pieces(iter(docs), limits)]
    padded = sum(n if n & (n - 1) == 0 else limits.tokens for n in lengths)
    assert sum(lengths) == sum(len(ids) // 4 for _, ids, _ in docs) > 0.98 * padded


def test_archives(spark, tmp_path):
    """Pages made up for the test, with shared, short, empty and missing payloads and header-like text in one."""
    shared, tricky = "same page " * 20, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb" * 5
    rows = [(5, "http://B.example/x", shared), (2, "http://a.example/", shared), (9, "http://a.example/", shared), (9, "http://a.example/", shared)]
    rows += [(i, u, h) for i, (u, h) in enumerate([("http://a.example/", "short"), (None, "short"), ("no\nurl", None), ("", tricky)], 20)] + [(None, "http://a.example/", shared)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, str(tmp_path / "warc"), records_per_archive=2)
    index = capture_index(spark, str(tmp_path / "warc")).orderBy("place").collect()
    want = []
    for page, _, html in rows:
        revisit = html == shared and page is not None and page > 2
        data = (html or "").encode()
        want.append((page, "revisit" if revisit else "response", 2 if revisit else None, len(data), hashlib.sha256(data).hexdigest()))
    order = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in index], key=order) == sorted(want, key=order)
    keys = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in index]
    assert keys == sorted(keys)
    write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert capture_index(spark, str(tmp_path / "empty")).count() == 0


def test_merging_runs():
    rng = random.Random(2)
    for k in range(8):
        runs = [sorted((rng.choice("abc"), "t", rng.randrange(9)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(row for run in runs for row in run)
    assert url_key("https://www.Example.com/A?b") == "com,example,www)/A?b"


def test_url_rules_and_model(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/")]
    weights = train_url_model(spark.createDataFrame(LABELLED_URLS, "url string, label int"))
    urls = {
        "http://a.EXAMPLE.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://new-casino.example.org/bonus": ("new-casino.example.org", "/bonus", None, "block"),
        "http://blog.example.org/garden/tips": ("blog.example.org", "/garden/tips", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("rule", F.lit(1))
    got = filter_urls(pages, rules, weights).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(urls.values())
    assert filter_urls(pages.limit(0), [], train_url_model(spark.createDataFrame([], "url string, label int"))).count() == 0


def test_url_model_on_urls_kept_out(spark):
    """Precision and recall on every fourth URL, and on names in forms that the table does not have."""
    kept_out = LABELLED_URLS[::4]
    weights = train_url_model(spark.createDataFrame([u for n, u in enumerate(LABELLED_URLS) if n % 4], "url string, label int"))
    more = [("http://casino-of-gold.example.org/x", 1), ("http://cheappills.example.net/", 1), ("http://www.visitessex.example.org/", 0), ("http://roadside-peacock.example.com/a", 0)]
    urls = dict(kept_out + more)
    found = filter_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), [], weights).orderBy("page_id").collect()
    blocked = {u for u, r in zip(urls, found, strict=True) if r.verdict == "block"}
    bad = {u for u, label in urls.items() if label}
    assert len(blocked & bad) >= 0.95 * max(len(blocked), len(bad))
    assert all((u in blocked) == bool(label) for u, label in more)
