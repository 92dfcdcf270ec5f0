"""Toxicity scores by weak supervision.

Many simple voters look at a text: insults from a word list, and words and word beginnings
that labelled texts show to be telling. A generative label model estimates how often each
voter speaks up in toxic and in clean texts and how voters are correlated, so that ten
voters which always agree count as one. Its posterior labels train a linear classifier on
hashed words and word beginnings, which scores every text in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.words import blocks, hash_words

# Labelled texts used at most, for voters, label model and classifier.
MAX_LABELLED = 10_000
BITS = 18
# Whole words (None) and the first bytes of words.
LEADS = (None, 4, 5, 6)
VOTERS = 120
FEATURES = 4_000
MIN_TEXTS = 4
# Log of how much likelier a feature must be in toxic texts.
LEAST_EVIDENCE = 2.0
ROUNDS = 200

INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting", "imbecile", "bastard",
    "asshole", "bitch", "jerk", "dumb", "ugly", "filthy", "vermin", "retard", "idiote", "imbécile", "connard", "salope", "ordure",
    "idiota", "imbécil", "estúpido", "basura", "cabrón", "dummkopf", "arschloch", "abschaum", "schlampe", "trottel",
)

# Lower-cases A-Z and turns every other ASCII character than letters into a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """Distinct feature numbers of each text."""
    data = b" ".join(texts).translate(_LETTERS)
    ends = np.cumsum([len(t) + 1 for t in texts])
    columns = []
    for i, lead in enumerate(LEADS):
        starts, hashes = hash_words(data, lead)
        columns.append(((hashes + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    if not len(starts):
        return [np.zeros(0, np.int64)] * len(texts)
    parts = np.split(np.stack(columns, 1).astype(np.int64), np.searchsorted(starts, ends[:-1]))
    return [np.unique(part) for part in parts]


def label_model(votes: np.ndarray, annotated: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of toxicity for each row of a 0/1 vote matrix.

    A voter that is silent says nothing. One that speaks up counts by how much more often
    it does so in toxic texts, divided by the sum of its correlations with all voters
    within the classes. The annotators are one more voter, whose accuracy is estimated as
    well. All rates come from expectation maximisation.
    """
    posterior = np.where(annotated, 0.9, 0.05)
    for _ in range(rounds):
        yes = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        no = ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 1)
        centred = votes - posterior[:, None] * yes - (1 - posterior)[:, None] * no
        spread = np.sqrt((centred**2).sum(0)) + 1e-9
        correlation = np.abs(centred.T @ centred) / spread / spread[:, None]
        correlation[correlation < 0.1] = 0
        weights = np.log(yes / no) / np.maximum(correlation.sum(0), 1)
        hit = np.clip(posterior[annotated].sum() / max(posterior.sum(), 1e-9), 0.5, 0.95)
        slip = np.clip((1 - posterior[annotated]).sum() / max((1 - posterior).sum(), 1e-9), 0.02, 0.5)
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        score = votes @ weights + np.where(annotated, np.log(hit / slip), np.log((1 - hit) / (1 - slip))) + np.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return posterior


def train_toxicity(labelled: DataFrame) -> np.ndarray:
    """Weights of the feature numbers, and last the bias, from rows ``text, toxic``."""

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(first, len(texts)), pa.array([f.astype(np.int32).tobytes() for f in text_features(texts)], pa.binary())],
                    ["toxic", "features"],
                )

    weights = np.zeros((1 << BITS) + 1)
    rows = labelled.select(F.col("toxic").cast("int"), "text").mapInArrow(featurise, "toxic int, features binary").collect()
    toxic = np.array([r["toxic"] for r in rows], bool)
    if not toxic.any() or toxic.all():
        weights[-1] = -4 if not toxic.any() else 4
        return weights
    features = [np.frombuffer(r["features"], np.int32) for r in rows]
    row, column = np.repeat(np.arange(len(rows)), [len(f) for f in features]), np.concatenate(features)
    in_toxic, in_clean = (np.bincount(column[keep[row]], minlength=1 << BITS) for keep in (toxic, ~toxic))

    evidence = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / ((~toxic).sum() + 1))
    evidence[in_toxic + in_clean < MIN_TEXTS] = 0
    by_list = [f for word in INSULTS for f in _word_feature(word)]
    telling = np.argsort(-evidence * np.sqrt(in_toxic), kind="stable")[:VOTERS]
    voters = np.unique(np.concatenate([np.array(by_list, np.int64), telling[evidence[telling] > LEAST_EVIDENCE]]))
    votes = np.zeros((len(rows), len(voters)))
    cast = np.isin(column, voters)
    votes[row[cast], np.searchsorted(voters, column[cast])] = 1
    posterior = label_model(votes, toxic)

    # Only signs of toxicity get a weight: what marks clean texts is mostly their language.
    chosen = np.argsort(-evidence * np.sqrt(in_toxic), kind="stable")[:FEATURES]
    chosen = np.sort(chosen[evidence[chosen] > LEAST_EVIDENCE])
    used = np.isin(column, chosen)
    row, column = row[used], np.searchsorted(chosen, column[used])
    linear, bias = np.zeros(len(chosen)), 0.0
    scale = np.sqrt(1 + np.bincount(column, minlength=len(chosen)))
    for _ in range(ROUNDS):
        error = posterior - 1 / (1 + np.exp(-np.clip(np.bincount(row, linear[column], len(rows)) + bias, -30, 30)))
        linear += (np.bincount(column, error[row], len(chosen)) / scale / np.sqrt(len(rows)) - 1e-3 * linear)
        linear = np.maximum(linear, 0)
        bias += 0.5 * error.mean()
    weights[chosen], weights[-1] = linear, bias
    return weights


def _word_feature(word: str) -> list[int]:
    """The feature number of a whole word."""
    hashes = hash_words(word.encode())[1]
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64).tolist()


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` (0 to 1) of each row of ``doc_id, text``.

    A null or empty text has the score of a text without any telling word. Rows are
    independent, so repeated and null ids keep a row each; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                sums = np.array([shipped.value[f].sum() for f in text_features(texts)]) + shipped.value[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["doc_id", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``text, toxic`` of at most ``max_rows`` labelled documents that are not held out, drawn by a hash of their id."""
    drawn = labels.where("toxic is not null and doc_id is not null").where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id")
