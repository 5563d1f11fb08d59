"""Small helpers for tables of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.session import materialize


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique long column ``name``, written out so that the numbers stay put.

    Row numbers depend on how a table is split into tasks. Later steps that join on them
    must all see one numbering, also when an executor is lost and its tasks run again.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
