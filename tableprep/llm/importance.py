"""Resample documents towards a target collection by hashed word features.

Texts of both collections become bags of hashed word runs. A document's weight is the log
ratio of how likely the target and the raw collection are to use its features; Gumbel noise
on top of the weights makes the highest scores a random draw without replacement in
proportion to them.

Words are hashed once, not at every place they stand: a dictionary of the words met so far
maps each to the CRC and length of its bytes, and an Aho-Corasick scan of a text lists these
payloads in order. The CRC of a run of words follows from those of its parts, so longer runs
need no further look at the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.contamination import WORD_BYTES
from tableprep.operators.ranking import with_positions
from tableprep.session import materialize

#: Words a dictionary may hold before a new one is begun; about 150 bytes each.
DICTIONARY_WORDS = 400_000
#: Bytes of text whose words are looked up together.
BLOCK = 4 << 20
#: The polynomial of CRC-32, lowest bit first.
POLYNOMIAL = np.uint64(0xEDB88320)
SPACE = np.uint64(crc32(b" "))


class WordDictionary:
    """The CRC and length of every word, found by one scan of a text."""

    def __init__(self, limit: int = DICTIONARY_WORDS):
        self.limit = limit
        self._begin()

    def _begin(self) -> None:
        from ahocorasick import Automaton

        self.known: set[bytes] = set()
        self.automaton = Automaton()

    def learn(self, words: set[bytes]) -> None:
        """Make sure that ``words`` are known; others may be forgotten."""
        if len(self.known) + len(words) > self.limit:
            self._begin()
        new = words - self.known
        for word in new:
            # With a space on both sides, a word isn't found inside a longer one.
            self.automaton.add_word(f" {word.decode('latin-1')} ", crc32(word) | len(word) << 32)
        if new:
            self.known |= new
            self.automaton.make_automaton()

    def payloads(self, words: bytes) -> tuple[np.ndarray, np.ndarray]:
        """CRCs and lengths of known words, which are separated by one space each."""
        if not words:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        found = np.fromiter((p for _, p in self.automaton.iter(f" {words.decode('latin-1')} ")), np.int64)
        return (found & 0xFFFFFFFF).astype(np.uint64), found >> 32


def _times(crc: np.ndarray, images: np.ndarray) -> np.ndarray:
    """A linear map of CRCs, given by what it makes of each of their 32 bits."""
    out = np.zeros_like(crc)
    for bit, image in enumerate(images):
        out ^= (crc >> np.uint64(bit) & np.uint64(1)) * image
    return out


@cache
def _zeros(n: int) -> np.ndarray:
    """What ``n`` more bytes do to the 32 bits of the CRC of what stands before them."""
    if n > 1:
        return _times(_zeros(n // 2), _zeros(n - n // 2))
    bits = np.uint64(1) << np.arange(32, dtype=np.uint64)
    for _ in range(8):
        bits = bits >> np.uint64(1) ^ (bits & np.uint64(1)) * POLYNOMIAL
    return bits


def join_crcs(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRCs of joined strings, from those of their two parts and the second part's size."""
    out = second.copy()
    for n in np.unique(size):
        at = size == n
        out[at] ^= _times(first[at], _zeros(int(n)))
    return out


def run_crcs(crc: np.ndarray, size: np.ndarray, longest: int) -> np.ndarray:
    """CRCs of all runs of one to ``longest`` words, joined by single spaces."""
    runs = [crc]
    if longest > 1 and len(crc) > 1:
        spaced = join_crcs(np.full(len(crc), SPACE), crc, size)
        for n in range(1, min(longest, len(crc))):
            runs.append(join_crcs(runs[-1][:-1], spaced[n:], size[n:] + 1))
    return np.concatenate(runs)


def hashed_features(text: Column | str, longest: int = 1, buckets: int = 10_000) -> Column:
    """(n_words long, features binary): the hash bucket of every word run of each text.

    Words are runs of digits, letters and characters outside ASCII, with A-Z in lower case.
    A run's bucket is the unsigned CRC-32 of its UTF-8 bytes modulo ``buckets``. Repeated
    runs are repeated. Null, empty and wordless texts have none. The binary holds
    little-endian unsigned numbers, of 16 bits if that is enough for ``buckets``.
    """
    kind = bucket_type(buckets)

    @F.pandas_udf("n_words long, features binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        dictionary = WordDictionary(DICTIONARY_WORDS)

        def block(texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
            dictionary.learn(set().union(*[t.split(b" ") for t in texts if t]))
            for text in texts:
                crc, size = dictionary.payloads(text)
                yield len(crc), (run_crcs(crc, size, longest) % np.uint64(buckets)).astype(kind).tobytes()

        for batch in batches:
            rows, texts, held = [], [], 0
            for text in batch:
                texts.append(b" ".join((text or "").encode().lower().translate(WORD_BYTES).split()))
                held += len(texts[-1])
                if held >= BLOCK:
                    rows += block(texts)
                    texts, held = [], 0
            rows += block(texts)
            yield pd.DataFrame(rows, columns=["n_words", "features"])

    return features(text)


def bucket_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the one binary column of ``features``.

    Every task sums up its own rows, so at most ``buckets`` numbers leave it.
    """
    kind = bucket_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), dtype=kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in features.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and the raw collection.

    Every bucket counts once more than it occurs, so that none has a share of zero.
    """
    size = len(raw)
    of_raw, of_target = int(raw.sum()) + size, int(target.sum()) + size
    ratios = [(t + 1) * of_raw / ((s + 1) * of_target) for s, t in zip(raw.tolist(), target.tolist(), strict=True)]
    return np.array([floor(1000 * log(r)) for r in ratios], dtype=np.int64)


def feature_weight(features: Column | str, gains: np.ndarray) -> Column:
    """The sum of the gains of each row's features; 0 without features."""
    kind = bucket_type(len(gains))

    @F.pandas_udf("long")
    def weight(rows: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(r, dtype=kind)].sum()) for r in rows], dtype="int64")

    return weight(features)


def gumbel_noise(key: Column | str, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on ``seed`` and the key's text only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text: str = "text",
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """(id, n_features, weight, score, rank): which documents to take to resemble ``target``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down:
    those with the highest scores, ``rank`` 1 first. Equal scores go by id, null ids last.
    All others have no rank. Each row of ``docs`` gives one row; rows that repeat an id share
    its noise, and a null id's noise is that of an empty one. Other columns are left out.

    The hashed features of ``docs`` are written out once, so texts are read only once. Ranks
    come from a range-partitioned sort of the scores: no task and no driver sees them all.
    """
    hashed = docs.select(F.col(id_col).alias("id"), hashed_features(text_col, longest, buckets).alias("hashed"))
    stored = materialize(hashed.select("id", "hashed.*"), "features")
    wanted = target.select(hashed_features(target_text, longest, buckets).alias("hashed")).select("hashed.features")
    gains = bucket_gains(bucket_counts(stored.select("features"), buckets), bucket_counts(wanted, buckets))
    width = np.dtype(bucket_type(buckets)).itemsize
    scored = stored.select(
        "id",
        "n_words",
        (F.octet_length("features") / width).cast("long").alias("n_features"),
        feature_weight("features", gains).alias("weight"),
    ).withColumn("score", F.col("weight") + gumbel_noise("id", seed))
    short = F.col("n_words") < min_words
    ordered = scored.select("*", short.alias("short"), (-F.col("score")).alias("down"), F.col("id").isNull().alias("unnamed"))
    drawn = percent * stored.where(~short).count() // 100
    placed = with_positions(ordered, [], ["short", "down", "unnamed", "id"], "place")
    return placed.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    )
