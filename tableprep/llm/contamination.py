"""Benchmark decontamination: find benchmark passages inside documents.

A prefix-filtered set join. Each benchmark item is cut into windows of ``window`` words; a
document is hit where it contains one. A window is a set of short word runs (shingles), and
a text that contains the window contains its rarest shingle. So the join looks up one
shingle for each window, its necessary prefix when shingles are ordered by how often all
documents use them. A match says where the window would have to start; matches that would
start before the document or end after it are dropped, and the rest are compared word by
word.

The benchmark is the stated query set: its windows are broadcast in blocks of bounded size,
and documents stay where they are, so nothing about them is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.llm.tables import free_name
from tableprep.session import materialize

#: Words are runs of digits, letters and all characters outside ASCII; A-Z count as a-z.
_KEEP = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
WORD_BYTES = bytes(b if b in _KEEP else 0x20 for b in range(256))

#: Vocabulary ids take this many bits, so that three fit into a 64-bit shingle code.
ID_BITS = 21
SHINGLE = 3

RESULT = "n_words long, n_hit long, hits binary, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(WORD_BYTES).split()


def shingle_codes(ids: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` ids (positive), -1 where an id is unknown (0)."""
    n = max(0, len(ids) - size + 1)
    code, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for k in range(size):
        part = ids[k : k + n]
        code = code << ID_BITS | part
        known &= part > 0
    return np.where(known, code, -1)


class WindowIndex:
    """The distinct windows of some benchmark items, found by their rarest shingle."""

    def __init__(self, items: list[Row], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            ids = self.ids(words_of(text), grow=True)
            size = min(window, len(ids))
            for a in range(len(ids) - size + 1 if size else 0):
                owners.setdefault(ids[a : a + size].tobytes(), set()).add(item)
        self.windows = [np.frombuffer(w, dtype=np.int64) for w in owners]
        self.items = [sorted(i for i in x if i is not None) for x in owners.values()]
        found = [np.unique(shingle_codes(w, min(SHINGLE, len(w)))) for w in self.windows]
        self.sizes = sorted({min(SHINGLE, len(w)) for w in self.windows})
        self.shingles = {s: np.unique(np.concatenate([f for f, w in zip(found, self.windows, strict=True) if min(SHINGLE, len(w)) == s])) for s in self.sizes}

    def ids(self, words: list[bytes], grow: bool = False) -> np.ndarray:
        known = self.vocabulary
        if grow:
            return np.array([known.setdefault(w, len(known) + 1) for w in words], dtype=np.int64)
        return np.array([known.get(w, 0) for w in words], dtype=np.int64)

    def places(self, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``ids`` of shingles that the windows use, and which ones they are."""
        codes, known = shingle_codes(ids, size), self.shingles[size]
        at = np.flatnonzero(codes >= 0)
        which = np.searchsorted(known, codes[at])
        same = known[np.minimum(which, len(known) - 1)] == codes[at]
        return at[same], which[same]

    def order(self, counts: dict[int, np.ndarray]) -> None:
        """File each window under its rarest shingle (the first of equals), given all counts."""
        filed: dict[int, list[tuple[int, int, int]]] = {s: [] for s in self.sizes}
        for n, w in enumerate(self.windows):
            size = min(SHINGLE, len(w))
            which = np.searchsorted(self.shingles[size], shingle_codes(w, size))
            offset = int(np.argmin(counts[size][which]))
            filed[size].append((int(which[offset]), offset, n))
        self.filed = {s: np.array(sorted(x), dtype=np.int64) for s, x in filed.items()}

    def search(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, start) for each occurrence of a window in a document's ids."""
        for size in self.sizes:
            at, which = self.places(ids, size)
            filed = self.filed[size]
            first = np.searchsorted(filed[:, 0], which)
            many = np.searchsorted(filed[:, 0], which, side="right") - first
            at, first = np.repeat(at, many), np.repeat(first, many)
            rows = filed[first + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)]
            for start, n in zip((at - rows[:, 1]).tolist(), rows[:, 2].tolist(), strict=True):
                w = self.windows[n]
                if start >= 0 and start + len(w) <= len(ids) and np.array_equal(ids[start : start + len(w)], w):
                    yield n, start


def _shingle_counts(docs: DataFrame, text_col: str, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often all documents use each shingle of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        counts = {s: np.zeros(len(own.shingles[s]), dtype=np.int64) for s in own.sizes}
        for batch in batches:
            for text in batch.column(0):
                ids = own.ids(words_of(text.as_py()))
                for size in own.sizes:
                    np.add.at(counts[size], own.places(ids, size)[1], 1)
        for size, n in counts.items():
            which = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(which), size), "shingle": which, "n": n[which]})

    totals = docs.select(text_col).mapInArrow(count, "size long, shingle long, n long").groupBy("size", "shingle").agg(F.sum("n").alias("n"))
    counts = {s: np.zeros(len(index.shingles[s]), dtype=np.int64) for s in index.sizes}
    for size, shingle, n in totals.collect():  # as many rows as the index has shingles
        counts[size][shingle] = n
    return counts


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    output: str = "contamination",
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """``docs`` with a struct column ``output``: n_words, n_hit, hits and items.

    A window is ``window`` consecutive words of an item; an item with fewer words, but not
    none, is one window. ``n_hit`` counts the document's words inside any occurrence of a
    window, ``hits`` has a bit for each word, ``items`` lists the ids (as strings) of items
    with occurring windows, sorted, each once.

    Null and empty texts have no words: such documents have no hits, such items no windows.
    Items that repeat, or share passages, are all listed; an item with a null id marks words
    but isn't listed. An existing column ``output`` is replaced. An empty benchmark hits
    nothing. The benchmark is handled in blocks of about ``block_bytes`` of text, each one
    a scan of the documents, so what is broadcast does not grow with it.
    """
    # Copies of an item would all fall into one block.
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    before = free_name(docs, f"{output}_before")
    out = docs.withColumn(before, F.lit(None).cast(StructType.fromDDL(RESULT)))
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b)
        index = WindowIndex(block.collect(), window)
        index.order(_shingle_counts(docs, text_col, index) if index.windows else {})
        if b:
            out = materialize(out, "contamination")
        out = out.withColumn(before, _mark(docs.sparkSession.sparkContext.broadcast(index))(text_col, before))
    return out.withColumn(output, F.col(before)).drop(before)


def _mark(shared):
    """A function that adds one block's hits to those of earlier blocks."""

    @F.pandas_udf(RESULT)
    def mark(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        index, rows = shared.value, []
        for text, bits, known in zip(texts, before["hits"], before["items"], strict=True):
            ids = index.ids(words_of(text))
            hit = np.zeros(len(ids), dtype=bool)
            if bits is not None:
                hit |= np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(ids)).astype(bool)
            items = set() if known is None else set(known)
            for n, start in index.search(ids):
                hit[start : start + len(index.windows[n])] = True
                items.update(index.items[n])
            rows.append((len(ids), int(hit.sum()), np.packbits(hit).tobytes(), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return mark


def is_contaminated(contamination: str = "contamination", share: int = 20) -> Column:
    """True where at least one word in ``share`` lies inside a benchmark window."""
    c = F.col(contamination)
    return (c["n_hit"] > 0) & (share * c["n_hit"] >= c["n_words"])
