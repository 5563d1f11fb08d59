"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Linking uses multi-index hashing. Fingerprints at most ``d`` bits apart, cut into ``m``
segments, have a segment in which they differ by at most ``d // m`` bits. So every
fingerprint is filed under its segments' values and under all values that close to them
(a small Hamming ball), and only fingerprints filed together are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.tables import free_name, numbered
from tableprep.operators.components import connected_components
from tableprep.session import materialize

BITS = 64
#: Shingles hashed before their bits are counted, which bounds memory for very long texts.
BLOCK = 1 << 16
#: The bits of each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(data: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without words.

    A bit is 1 if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    from xxhash import xxh64_intdigest

    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1 :]
    count = np.zeros((8, 8), dtype=np.int64)
    for a in range(0, len(last), BLOCK):
        pairs = zip(starts[a : a + BLOCK].tolist(), last[a : a + BLOCK].tolist(), strict=False)
        h = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in pairs], dtype="<u8")
        places = h.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        count += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * count > len(last), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of each text over runs of ``shingle`` words, A-Z in lower case.

    A text with fewer words is one shingle; null, empty and blank texts get 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash((t or "").encode(), shingle) for t in texts], dtype="int64")

    return of(text)


def _close_groups(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Connected groups of two or more distinct fingerprints, each with one of its members.

    A fingerprint leaves ``rest`` when it is reached, so pairs are never listed.
    """
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        group, front = [], [root]
        while front and len(rest):
            near = np.bitwise_count((rest ^ front.pop()).view(np.uint64)) <= distance
            if near.any():
                group.append(rest[near])
                front.extend(rest[near])
                rest = rest[~near]
        if group:
            yield np.concatenate(group), root


def fingerprint_links(prints: DataFrame, distance: int = 3, segments: int = 2) -> DataFrame:
    """(u, v): enough links between fingerprints at most ``distance`` bits apart to connect
    all that are connected by such links.

    ``prints`` has one column of distinct long fingerprints.
    """
    width = BITS // segments
    ball = [sum(1 << b for b in bits) for r in range(distance // segments + 1) for bits in combinations(range(width), r)]
    value = F.col(prints.columns[0])
    mask = F.lit((1 << width) - 1)
    parts = F.array(*[F.shiftrightunsigned(value, width * s).bitwiseAND(mask) for s in range(segments)])
    filed = prints.select(value.alias("print"), F.posexplode(parts).alias("segment", "part")).select(
        "print", "segment", "part", F.explode(F.lit(ball)).alias("flip")
    )
    slots = filed.select("segment", F.col("part").bitwiseXOR(F.col("flip")).alias("slot"), (F.col("flip") == 0).cast("long").alias("own"), "print")

    def links(rows: np.ndarray) -> pa.RecordBatch:
        changes = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        edges = np.concatenate(([0], changes, [len(rows)]))
        u, v = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        # Two close fingerprints also meet in the slot that is one's own part.
        for g in np.flatnonzero((np.diff(edges) > 1) & (np.maximum.reduceat(rows[:, 2], edges[:-1]) > 0)):
            for members, root in _close_groups(rows[edges[g] : edges[g + 1], 3], distance):
                u.append(members)
                v.append(np.full(len(members), root))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last slot may go on in the next batch
        for batch in batches:
            rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            if not len(rows):
                continue
            last = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            if last.all() and held and (held[0][0, :2] == rows[0, :2]).all():
                held.append(rows)
                continue
            if held or not last.all():
                yield links(np.concatenate([*held, rows[~last]]))
            held = [rows[last]]
        if held:
            yield links(np.concatenate(held))

    return slots.repartition("segment", "slot").sortWithinPartitions("segment", "slot").mapInArrow(compare, "u long, v long")


def fingerprint_components(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(fingerprint, component) for each distinct value of ``prints.fingerprint``."""
    nodes = materialize(prints.select("fingerprint").distinct(), "fingerprints")
    return connected_components(nodes.withColumnRenamed("fingerprint", "node"), fingerprint_links(nodes, distance)).select(
        F.col("node").alias("fingerprint"), "component"
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """(id, fingerprint long, component): documents linked by close fingerprints share a component.

    ``component`` is the smallest id among documents that can be reached over links of at
    most ``distance`` differing bits, the document itself included. Every row of ``docs``
    gives one row. Null ids never name a component unless all its ids are null. Texts
    without words share fingerprint 0 and are linked like others. Other columns are ignored.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fingerprint")), "prints")
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = materialize(fingerprint_components(prints, distance).join(smallest, "fingerprint"), "groups")
    names = groups.groupBy("component").agg(F.min("least").alias("name"))
    named = groups.join(names, "component").select("fingerprint", "name")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", F.col("name").alias("component"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each component of :func:`near_duplicates`.

    The one with the smallest id stays (null ids come last); of rows that repeat that id,
    one stays. Columns and rows that stay are unchanged.
    """
    row, mark = free_name(docs, "row_id"), free_name(docs, "fingerprint")
    rows = numbered(docs.withColumn(mark, fingerprint(text_col, shingle)), row)
    prints = rows.select(F.col(mark).alias("fingerprint"), F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(row).alias("row")).alias("key"))
    best = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    keep = fingerprint_components(prints, distance).join(best, "fingerprint").groupBy("component").agg(F.min("key").alias("key"))
    return rows.join(keep.select(F.col("key.row").alias(row)), row, "left_semi").select(docs.columns)
