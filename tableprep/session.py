"""Where jobs keep intermediate state.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and streaming jobs keep
their progress under a checkpoint location. Both must live in storage every executor can
reach, which a cluster names in ``spark.checkpoint.dir``. The helpers read that setting
from the session. Only a local-mode session without it (a laptop, a unit test) falls back
to a fresh temporary folder.
"""

from __future__ import annotations

import atexit
import functools
import tempfile
import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set on the SparkContext as well."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tableprep-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/tableprep/{name}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for a job's own output.

    What the job writes there lasts until the process ends, also if the session stops before.
    """
    path = _new_path(spark, name)
    _keep(spark, path)
    return path


_scopes = threading.local()
#: File systems and folders to remove when the process ends.
_kept: list[tuple[JavaObject, JavaObject]] = []


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and the path as it knows it. Both outlive the session."""
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()), location


def _keep(spark: SparkSession, path: str) -> None:
    _kept.append(_located(spark, path))


def _scope_stack() -> list[list[str]]:
    """The open :func:`staged` jobs of this thread, outermost first."""
    if not hasattr(_scopes, "stack"):
        _scopes.stack = []
    return _scopes.stack


def _own(spark: SparkSession, path: str) -> None:
    """Note who removes ``path``: the enclosing staged job, or else the end of the process."""
    stack = _scope_stack()
    if stack:
        stack[-1].append(path)
    else:
        _keep(spark, path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` (a lost executor re-reads the table instead of
    recomputing it), but in columnar form, which is far cheaper for wide intermediate
    results, and the stored values are exactly those later steps will see. Inside a
    :func:`staged` job the table is removed when the job has written its result, elsewhere
    when the process ends.
    """
    spark = df.sparkSession
    path = _new_path(spark, name)
    _own(spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this process wrote itself (through the cluster's file system)."""
    for path in paths:
        files, location = _located(spark, path)
        files.delete(location, True)


@atexit.register
def _remove_kept() -> None:
    """Drop what lazy results still read from, once no more results can be asked for."""
    for files, location in _kept:
        files.delete(location, True)


def staged(fn):
    """Run a multi-stage job, keep its result as a table, drop its intermediate tables.

    The job's stages are written by :func:`materialize`; once the result itself is written
    nothing refers to them any more, so they are deleted. Only folders created by this
    call are removed, and the result table belongs to an enclosing staged job, if any, or
    else lasts until the process ends. Jobs in other threads have scopes of their own.
    """

    @functools.wraps(fn)
    def run(*args, **kwargs):
        stack = _scope_stack()
        stack.append([])
        spark = path = None
        try:
            out = fn(*args, **kwargs)
            spark = out.sparkSession
            path = _new_path(spark, "result")
            out.write.parquet(path)
        finally:
            created = stack.pop()
            if path is not None:
                _own(spark, path)
            if created:
                remove_tables(spark or SparkSession.active(), created)
        return spark.read.schema(out.schema).parquet(path)

    return run
