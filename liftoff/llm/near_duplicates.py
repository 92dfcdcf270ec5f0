"""Near-duplicate documents: banded MinHash with sequential Bayesian verification.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of
at least 0.75, and grouped by the links. The work per step:

1. Each text is sketched: set size, a 128-bit digest of the set and one key per band of
   MinHash values. Texts with equal sets become one node, whatever their number.
2. Nodes that share a band key are candidates. First every bucket is compared with its
   best-connected node only; in a group of copies that is the text the others derive
   from. This joins nearly all that belongs together at a cost linear in the bucket.
3. Buckets that still hold several components are compared in full, in blocks of bounded
   size, and only pairs across components. Tasks compare signature batches and give up a
   pair as soon as the posterior probability of a link falls below ``MISS``; only
   survivors leave the task.
4. Survivors of both passes are verified on their full shingle sets.

A link is missed when no band agrees (1 in 4 million at similarity 0.75) or when its
signature looks unlike one (``MISS`` at each of the batches).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.components import connected_components
from liftoff.llm.words import blocks, mix, shingle_set, split_hashes
from liftoff.session import materialize, scratch_path, scratch_scope

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 40
BAND_ROWS = 4
SIGNATURE = 512
BATCH = 32
MISS = 1e-4
BLOCK_ROWS = 1024

_rng = np.random.default_rng(20)
_SCALE = _rng.integers(0, 1 << 32, SIGNATURE, np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, SIGNATURE, np.uint64).astype(np.uint32)


def minhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` MinHash values of a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(low, (short[i : i + 512, None] * _SCALE[:size] + _SHIFT[:size]).min(0), out=low)
    return low


def fewest_matches(compared: int, miss: float = MISS) -> int:
    """Fewest equal values among ``compared`` that leave a link at least ``miss`` likely.

    With a uniform prior the similarity has a Beta posterior, whose upper tail at the
    threshold is a binomial sum.
    """
    t, tail = PERCENT / 100, 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if tail >= miss:
            return m
    return compared


FEWEST = [fewest_matches(n) for n in range(BATCH, SIGNATURE + 1, BATCH)]


def plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indices of the row pairs of two signature matrices that may be linked, batch by batch."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for k, fewest in enumerate(FEWEST):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(1)
        keep = matches >= fewest
        alive, matches = alive[keep], matches[keep]
        if not len(alive):
            break
    return alive


def _set_digest(shingles: np.ndarray) -> tuple[int, int]:
    return int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64))


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for first, texts in blocks(batch["text"].to_pylist(), lower=True):
            sizes, digests, keys = [], [], []
            for words in split_hashes(texts):
                shingles = shingle_set(words, SHINGLE_WORDS)
                sizes.append(len(shingles))
                digests.append(_set_digest(shingles))
                if len(shingles):
                    pairs = minhash(shingles, BANDS * BAND_ROWS).view(np.uint64).reshape(BANDS, BAND_ROWS // 2)
                    keys.append(mix(mix(pairs[:, 0] + bands) + pairs[:, 1]).view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, len(texts)),
                    pa.array(sizes, pa.int64()),
                    pa.array([d[0] for d in digests], pa.int64()),
                    pa.array([d[1] for d in digests], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in blocks(batch["text"].to_pylist(), lower=True):
            sets = [s for s in (shingle_set(w, SHINGLE_WORDS) for w in split_hashes(texts)) if len(s)]
            digests = [_set_digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d[0] for d in digests], pa.int64()),
                    pa.array([d[1] for d in digests], pa.int64()),
                    pa.array([minhash(s, SIGNATURE).astype("<u2").tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["set_a", "set_b", "signature", "shingles"],
            )


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, SIGNATURE)


def _prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield batch.select(["a", "b"]).take(pa.array(plausible(_signatures(batch["left"]), _signatures(batch["right"]))))


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            common = 0
            if 100 * min(len(x), len(y)) >= PERCENT * max(len(x), len(y)):
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _across(group: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Pairs of a block pair that lie in two components, look linked and share no earlier band."""
    node, component, side, signature = (group[k] for k in ("node", "component", "side", "signature"))
    band, same_block = int(group["band"][0]), group["i"][0] == group["j"][0]
    found = []
    for x in range(len(node)):
        others = np.flatnonzero(component != component[x])
        others = others[others > x] if same_block else others[(side[others] == 1) & (side[x] == 0)]
        if not len(others):
            continue
        close = plausible(np.broadcast_to(signature[x], (len(others), SIGNATURE)), signature[others])
        for y in others[close]:
            agree = (signature[x, : BANDS * BAND_ROWS] == signature[y, : BANDS * BAND_ROWS]).reshape(BANDS, BAND_ROWS).all(1)
            if int(agree.argmax()) == band:
                found.append(np.array([node[x], node[y]]))
    return found


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each run of rows with one (band, key, i, j); runs may cross batches."""
    columns = ["band", "key", "i", "j", "side", "node", "component"]
    held: dict[str, np.ndarray] | None = None

    def pairs(run: dict[str, np.ndarray]) -> pa.RecordBatch:
        found = np.array(_across(run), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found.min(1, initial=2**63 - 1)), pa.array(found.max(1, initial=-(2**63)))], ["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        rows = {c: batch[c].to_numpy(zero_copy_only=False) for c in columns} | {"signature": _signatures(batch["signature"])}
        if held:
            rows = {c: np.concatenate([held[c], rows[c]]) for c in rows}
        change = np.flatnonzero(np.any([np.diff(rows[c]) != 0 for c in columns[:4]], axis=0)) + 1
        cuts = [0, *change.tolist()]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield pairs({c: v[start:end] for c, v in rows.items()})
        held = {c: v[cuts[-1] :] for c, v in rows.items()}
    if held:
        yield pairs(held)


def _linked(pairs: DataFrame, profiles: DataFrame, prune: bool) -> DataFrame:
    """The pairs a, b whose full shingle sets are similar enough."""
    steps = [("signature", _prune)] * prune + [("shingles", _confirm)]
    for column, function in steps:
        side = profiles.select(F.col("node"), F.col(column))
        pairs = (
            pairs.join(side.toDF("a", "left"), "a")
            .join(side.toDF("b", "right"), "b")
            .select("a", "b", "left", "right")
            .mapInArrow(function, "a long, b long")
        )
    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``doc_id, text`` by links between near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id of its group) and ``first`` (true for exactly one
    row of every group). A-Z are lower-cased; a text of fewer than five words has its
    whole sequence as one shingle; a null, empty or blank text has no shingle and forms
    a group of its own. Rows that repeat a doc_id are separate documents; a null doc_id
    counts as larger than any other and is its group's id only if the group has no other.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    with scratch_scope(spark):
        sketches = materialize(
            docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "sketches",
        )
        nodes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("node"))
        keys = (
            sketches.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
            .select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "key"))
        )
        shared = keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
        members = materialize(keys.join(shared, ["band", "key"]), "members")

        ties = members.groupBy("node").agg(F.sum("size").alias("ties"))
        wanted = ties.select(F.col("node").alias("row")).join(sketches.drop("bands"), "row")
        profiles = materialize(
            docs.join(wanted.select("doc_id").distinct().withColumnRenamed("doc_id", "wanted"), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
            .select("text")
            .mapInArrow(_profile, "set_a long, set_b long, signature binary, shingles binary")
            .join(wanted.select("set_a", "set_b", F.col("row").alias("node")), ["set_a", "set_b"])
            .dropDuplicates(["node"])
            .select("node", "signature", "shingles"),
            "profiles",
        )
        centres = members.join(ties, "node").groupBy("band", "key").agg(F.max(F.struct("ties", (-F.col("node")).alias("minus"))).alias("centre"))
        spokes = (
            members.join(centres, ["band", "key"])
            .select("node", (-F.col("centre.minus")).alias("centre"))
            .where("node <> centre")
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
            .distinct()
        )
        links = materialize(_linked(spokes, profiles, prune=True), "links")
        parts = materialize(connected_components(links), "parts")

        placed = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        n_blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
        dealt = (
            placed.join(mixed.select("band", "key"), ["band", "key"], "left_semi")
            .join(profiles.select("node", "signature"), "node")
            .withColumn("block", F.pmod(F.hash("node"), n_blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .select(
                "band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "component", "signature",
            )
        )
        found = (
            dealt.repartition("band", "key", "i", "j")
            .sortWithinPartitions("band", "key", "i", "j")
            .mapInArrow(_compare, "a long, b long")
        )
        late = materialize(_linked(materialize(found, "found"), profiles, prune=False), "late-links")
        # Late links join whole components, so only those need another pass.
        joined = connected_components(
            late.join(parts.toDF("a", "from"), "a", "left")
            .join(parts.toDF("b", "to"), "b", "left")
            .select(F.coalesce("from", "a").alias("a"), F.coalesce("to", "b").alias("b"))
        )
        parts = (
            parts.join(joined.toDF("component", "wider"), "component", "full")
            .select(F.coalesce("node", "component").alias("node"), F.coalesce("wider", "component").alias("component"))
        )

        grouped = (
            sketches.drop("bands")
            .join(nodes, ["set_a", "set_b"], "left")
            .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("row")))
            .join(parts, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .select("row", "doc_id", "n_shingles", "component")
        )
        order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
        heads = grouped.groupBy("component").agg(F.min(order).alias("head"))
        out = scratch_path(spark, "near-duplicates")
        grouped.join(heads, "component").select(
            "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("first")
        ).write.parquet(out)
    return spark.read.parquet(out)


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of every group of near-duplicates in a table with a ``text``, all columns unchanged.

    The rows are stored with a number first, so that rows which repeat an id stay apart.
    """
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")), "numbered")
    others = near_duplicates(numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))).where(~F.col("first"))
    return numbered.join(others.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")
