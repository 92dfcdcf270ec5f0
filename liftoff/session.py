"""Session-level helpers: the shared checkpoint folder and scratch folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: register spark.checkpoint.dir with the context."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame, name: str = "stage", partition_by: Sequence[str] = ()) -> DataFrame:
    """Cut lineage by writing the rows as Parquet under the shared checkpoint folder.

    The rows are computed once and read back from storage every executor can reach,
    so they survive executor loss (unlike local checkpoints), later plans start from
    a leaf instead of repeating the work, and the planner knows the stored size when
    it chooses between a broadcast and a shuffle join. With ``partition_by`` (the last
    columns), later filters on these columns read only the files that match.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    _made.append(path)
    return (spark.read.schema(df.schema) if partition_by else spark.read).parquet(path)


# Scratch folders written by materialize in this process, oldest first.
_made: list[str] = []


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders materialized inside the block when it ends.

    Use it around work whose result is stored elsewhere before the block ends (for
    example a table written from intermediate per-key tables); only folders this
    process created inside the block are removed.
    """
    start = len(_made)
    try:
        yield
    finally:
        created = _made[start:]
        del _made[start:]
        for path in created:
            delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote, on whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/liftoff-work/{name}-{uuid.uuid4().hex[:12]}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the given files or folders: path, total size, file count, mtime.

    It changes whenever an input is rewritten, grown or replaced, so a table derived
    from the inputs can be reused only while they are unchanged.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has task slots.

    A file written as one large row group is read by one task, which then does all
    per-row work alone. When the scan has fewer partitions than the default
    parallelism, rows are dealt round-robin over that many partitions; large inputs,
    which already have enough splits, pass through untouched.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) leave the plan to the server
        return df
    return df.repartition(slots) if splits < slots else df
