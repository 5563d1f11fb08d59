"""Idempotent sinks for micro-batches, and readers of their current state.

Spark replays the last micro-batch after a restart, so every write below is keyed by the
batch id and overwrites exactly what that batch wrote before: a replay changes nothing, and
progress saved in the checkpoint location guarantees no batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
#: A change log is summed up in a snapshot after this many micro-batches.
SNAPSHOT_EVERY = 50
ALL_BATCHES = 1 << 62


def write_batch(df: DataFrame, path: str, batch_id: int, state: Callable[[DataFrame], DataFrame], snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Add one micro-batch to the change log at ``path``; a replayed batch replaces itself.

    Every ``snapshot_every`` batches, what ``state`` makes of the log is written as a
    snapshot. Readers need one snapshot and the few batches since, however long the job has
    been running.
    """
    last = batch_id // snapshot_every * snapshot_every + snapshot_every - 1  # of this batch's period
    df.write.mode("overwrite").parquet(f"{path}/changes/{last}/{BATCH}={batch_id}")
    if batch_id == last:
        state(read_log(df.sparkSession, path, batch_id + 1)).drop(BATCH).write.mode("overwrite").parquet(f"{path}/snapshots/{last}")


def _periods(spark: SparkSession, pattern: str, depth: int) -> list[tuple[int, str]]:
    """(last batch, folder) of the periods that a file pattern finds, the files lying ``depth`` folders deep."""
    sc = spark.sparkContext
    files = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = set()
    for status in files.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(files) or []:
        folder = status.getPath()
        for _ in range(depth):
            folder = folder.getParent()
        found.add((int(folder.getName()), folder.toString()))
    return sorted(found)


def read_log(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The last snapshot and all changes since, up to the batch ahead of ``before``.

    ``batch_id`` says which batch wrote a row; rows of the snapshot have that of its last
    batch. Only folders of that time are listed and read. None if nothing was written yet.
    """
    snapshots = [x for x in _periods(spark, f"{path}/snapshots/*/_SUCCESS", 1) if x[0] < before]
    known = snapshots[-1][0] if snapshots else -1
    parts = [spark.read.parquet(folder).withColumn(BATCH, F.lit(known).cast("long")) for _, folder in snapshots[-1:]]
    for last, folder in _periods(spark, f"{path}/changes/*/{BATCH}=*/_SUCCESS", 2):
        if last > known:
            changes = spark.read.parquet(folder).withColumn(BATCH, F.col(BATCH).cast("long"))
            parts.append(changes.where((F.col(BATCH) > known) & (F.col(BATCH) < before)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch: a distributed ``max_by``."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, "_v.*")


def changelog_sink(path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding each batch's updated rows to a change log."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, lambda log: newest(log, keys), snapshot_every)
    return sink


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current state of a change log: the latest row of each key."""
    return newest(read_log(spark, path, ALL_BATCHES), keys).drop(BATCH)


def run_available(query) -> None:
    """Block until an ``availableNow`` query has processed everything, surfacing failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
