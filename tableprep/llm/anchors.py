"""Find text that occurs more than once by hashes taken at chosen places (anchors).

Shared by the substring deduplicators. Each chooses its own anchors; here are the hashing,
the keyed and packed texts that their steps read, and the search for repeated hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 20
#: Hashes gathered before they are handed to Spark.
BATCH = 1 << 20
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F
POSITION_BITS = 32

#: ``place`` holds the position in its low 32 bits and can hold a second hash above them; it is
#: -1 - place if the hash is known to repeat. It stands beside the hash because shuffled rows
#: compress best if what differs from row to row is together.
HASHES = "hash long, place long, row long"

#: Strings at successive positions from ``start``: a hash of each and 31 bits of a second one,
#: which is -1 - second if the string is known to repeat. Equal strings have an equal ``meet``.
RUNS = "meet long, row long, start long, hashes array<long>, seconds array<int>"


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ranges in ascending order.

    A polynomial over byte values modulo 2^64: running sums give every range in one step.
    Another odd ``base`` gives other hashes.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        first = int(starts[a])
        b = max(a + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
        part = data[first : int(ends[b - 1])]
        size = 1 << max(12, int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[part] * _powers(base, size)[: len(part)], out=sums[1:])
        at = starts[a:b] - first
        out[a:b] = (sums[ends[a:b] - first] - sums[at]) * _powers(_inverse(base), size)[at]
        a = b
    return scramble(out)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, text) with a key that depends on nothing but the ids and texts.

    So tasks that run again, or scan the table a second time, find the same keys. Rows that
    repeat exactly share one; different rows don't, see :func:`settle_keys`.
    """
    text = F.coalesce(text_col, F.lit(""))
    keys = F.xxhash64(id_col, text).alias("row"), F.xxhash64(text, F.lit(1), id_col).alias("spare")
    return settle_keys(docs.select(*keys, F.col(id_col).alias("id"), text.alias("text")))


def settle_keys(texts: DataFrame) -> DataFrame:
    """``texts`` without ``spare``, which becomes the key of rows that share their ``row`` with different ones.

    Of n rows, about n * n / 2^64 do: some hundreds among 10^11, so their keys are broadcast.
    """
    shared = texts.groupBy("row").agg(F.min("spare").alias("a"), F.max("spare").alias("b")).where("a < b").select("row", F.lit(True).alias("shared"))
    settled = texts.join(F.broadcast(shared), "row", "left")
    return settled.select(F.when(F.col("shared"), F.col("spare")).otherwise(F.col("row")).alias("row"), *[c for c in texts.columns if c not in {"row", "spare"}])


def packed_texts(texts: DataFrame) -> DataFrame:
    """(row, id, packed): the texts compressed, as they are shuffled. Joins on ``row`` share one shuffle."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=3).compress
        return pd.Series([squeeze(t.encode()) for t in texts], dtype=object)

    return texts.select("row", "id", pack("text").alias("packed"))


def unpack(packed: bytes) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(packed)


def with_second_hash(positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``positions`` with 31 bits of a second hash above them, see HASHES."""
    return (hashes >> np.uint64(POSITION_BITS + 1) << np.uint64(POSITION_BITS)).astype(np.int64) | positions


def _gathered(found: Iterable[tuple]) -> Iterator[list[tuple]]:
    """The texts in ``found`` in lists of about BATCH hashes; the last one can be empty."""
    held, size = [], 0
    for one in found:
        held.append(one)
        size += len(one[1])
        if size >= BATCH:
            yield held
            held, size = [], 0
    yield held


def _repeats(key: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of hashes occur earlier in the arrays, and which occur anywhere else in them."""
    order = np.lexsort((second, key)) if second.any() else np.argsort(key, kind="stable")
    later = np.zeros(len(key), dtype=bool)
    later[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
    known = later.copy()
    known[order[:-1]] |= later[order[1:]]
    return later, known


def hash_batches(found: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Batches of HASHES from (row, positions, hashes) of each text.

    Hashes repeat if the second hashes beside their positions, if any, are equal as well.
    A hash that a batch holds twice is known to repeat, so one of its rows speaks for the
    batch and the others get keys of their own. However common a passage is, one task
    sends few rows for it.
    """

    def batch(held: list[tuple]) -> pa.RecordBatch:
        sizes = [len(p) for _, p, _ in held]
        row = np.repeat(np.array([r for r, _, _ in held], dtype=np.int64), sizes)
        position = np.concatenate([p for _, p, _ in held]) if held else np.empty(0, np.int64)
        key = np.concatenate([h for _, _, h in held]) if held else np.empty(0, np.uint64)
        second, position = position >> POSITION_BITS, position & ((1 << POSITION_BITS) - 1)
        later, known = _repeats(key, second)
        own = scramble(scramble(row.view(np.uint64)) + position.astype(np.uint64))
        key = np.where(later, own, key).view(np.int64)
        place = np.where(later, 0, second) << POSITION_BITS | position
        place = np.where(known, -1 - place, place)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, place, row)], ["hash", "place", "row"])

    for held in _gathered(found):
        yield batch(held)


def run_batches(found: Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Batches of RUNS from (row, positions, meeting places, hashes, second hashes) of each text.

    Strings that are equal must have the same meeting place, a hash of something in them.
    Neighbours that share theirs travel as one run, so a string takes little more room than its
    hashes. Strings that a batch holds twice are treated as in :func:`hash_batches`.
    """

    def batch(held: list[tuple]) -> pa.RecordBatch:
        row = np.repeat(np.array([r for r, *_ in held], dtype=np.int64), [len(one[1]) for one in held])
        position, meet, key, second = (np.concatenate([one[i] for one in held]) if held else np.empty(0, np.uint64) for i in range(1, 5))
        position, second = position.astype(np.int64), (second >> np.uint64(33)).astype(np.int32)
        later, known = _repeats(key, second)
        breaks = (np.diff(row) != 0) | (np.diff(position) != 1) | (np.diff(later.view(np.int8)) != 0) | (~later[1:] & (meet[1:] != meet[:-1]))
        first = np.concatenate(([0], np.flatnonzero(breaks) + 1)) if len(row) else np.empty(0, np.int64)
        own = scramble(scramble(row[first].view(np.uint64)) + position[first].astype(np.uint64))
        ends = pa.array(np.append(first, len(row)), pa.int32())
        second = np.where(later, 0, second)
        columns = [
            pa.array(np.where(later[first], own, meet[first]).view(np.int64)),
            pa.array(row[first]),
            pa.array(position[first]),
            pa.ListArray.from_arrays(ends, pa.array(np.where(later, np.uint64(0), key).view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(np.where(known, -1 - second, second).astype(np.int32))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["meet", "row", "start", "hashes", "seconds"])

    for held in _gathered(found):
        yield batch(held)


def repeated_positions(hashes: DataFrame) -> DataFrame:
    """(row, positions): the places of each text whose hash occurs anywhere else."""
    known = F.col("place") < 0
    place = F.when(known, -1 - F.col("place")).otherwise(F.col("place"))
    split = hashes.select("hash", "row", known.alias("known"), place.alias("place"), F.shiftright(place, POSITION_BITS).alias("second"))
    often = F.count("*").over(Window.partitionBy("hash", "second")) > 1
    position = F.col("place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    return split.withColumn("often", often).where("known or often").groupBy("row").agg(F.collect_list(position).alias("positions"))


def repeated_in_runs(runs: DataFrame) -> DataFrame:
    """(row, positions): the places of each text whose string occurs anywhere else.

    Runs are shuffled as they are. Equal strings meet by ``meet``, so they can be taken apart after that.
    """
    both = F.posexplode(F.arrays_zip("hashes", "seconds")).alias("i", "one")
    split = runs.repartition("meet").select("meet", "row", "start", both)
    known = F.col("one.seconds") < 0
    second = F.when(known, -1 - F.col("one.seconds")).otherwise(F.col("one.seconds"))
    position = (F.col("start") + F.col("i")).cast("int")
    split = split.select("meet", "row", position.alias("position"), known.alias("known"), F.col("one.hashes").alias("hash"), second.alias("second"))
    often = F.count("*").over(Window.partitionBy("meet", "hash", "second")) > 1
    return split.withColumn("often", often).where("known or often").groupBy("row").agg(F.collect_list("position").alias("positions"))
