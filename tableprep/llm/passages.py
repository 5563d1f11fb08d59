"""Remove passages of words that occur more than once anywhere in a collection.

Hashing the words at every position would shuffle the whole collection many times over.
Positions in a difference cover are enough: for any two positions there is a shift, smaller
than the period, that takes both into the cover. So if a long passage occurs twice, both
copies have an anchor at the same distance from their start. Only around anchors that
repeat is the text then compared at full length. Windows are sent to where the smallest hash
of their pieces leads: neighbours mostly share it and travel together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.anchors import (
    BASE,
    HASHES,
    RUNS,
    SECOND_BASE,
    hash_batches,
    keyed_texts,
    packed_texts,
    range_hashes,
    repeated_in_runs,
    repeated_positions,
    run_batches,
    unpack,
)

#: Difference covers by period: every difference modulo the period lies between two members.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 6, 8, 18),
    31: (0, 1, 3, 8, 12, 18),
}


class Words:
    """The words of a text, joined by single spaces, and where each begins."""

    def __init__(self, text: bytes):
        words = text.split()
        self.n = len(words)
        self.data = np.frombuffer(b" ".join([*words, b""]), dtype=np.uint8)
        self.starts = np.concatenate(([0], np.flatnonzero(self.data == 0x20) + 1))

    def hashes(self, at: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
        return range_hashes(self.data, self.starts[at], self.starts[at + size], base)

    def without(self, gone: np.ndarray) -> str:
        """The words left, joined by single spaces."""
        kept = self.data[np.repeat(~gone, np.diff(self.starts))]
        return kept[:-1].tobytes().decode()


def covered(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """A mask of ``size`` places, true from ``before`` places ahead of each position to ``after`` behind it."""
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, np.clip(at - before, 0, size), 1)
    np.add.at(edge, np.clip(at + after, 0, size), -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, period: int = 21
) -> DataFrame:
    """(id, n_words, n_removed, kept): each document without its repeated passages.

    Every word goes that lies in ``window`` consecutive words which also start at any other
    place, in another document or the same one; so all copies go, not all but one. Windows
    are judged on the input. Words are separated by ASCII white space and compared as they
    are, through two hashes of 95 bits together; ``kept`` joins the words left with single spaces.

    Each row of ``docs`` is a document, also if it repeats another or its id is null. Null,
    empty and short texts have no windows and stay whole. Other columns are left out.
    ``period`` (a key of COVERS) trades fewer anchors for shorter and so less telling ones.
    """
    anchor = window - period + 1
    if anchor < 1:
        raise ValueError("the period can't exceed the window")
    cover = np.array(COVERS[period])
    texts = keyed_texts(docs, id_col, text_col)
    packed = packed_texts(texts)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    words = Words(text.as_py().encode())
                    if words.n >= window:
                        at = (np.arange(0, words.n, period)[:, None] + cover).ravel()
                        at = at[at + anchor <= words.n]
                        yield row, at, words.hashes(at, anchor)

        return hash_batches(found())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for row, text, positions in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                    words = Words(unpack(text))
                    at = np.flatnonzero(covered(positions.values.to_numpy(), period - 1, 1, words.n - window + 1))
                    pieces = words.hashes(np.arange(words.n - anchor + 1), anchor)
                    meet = np.lib.stride_tricks.sliding_window_view(pieces, period).min(axis=1)[at]
                    yield row, at, meet, words.hashes(at, window), words.hashes(at, window, SECOND_BASE)

        return run_batches(found())

    id_type = docs.schema[id_col].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, positions in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
                words = Words(unpack(text))
                at = positions.values.to_numpy() if positions.is_valid else np.empty(0, np.int64)
                gone = covered(at, 0, window, words.n)
                n_words.append(words.n)
                n_removed.append(int(gone.sum()))
                kept.append(words.without(gone))
            columns = [batch.column(1), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_removed", "kept"])

    likely = repeated_positions(texts.select("row", "text").mapInArrow(anchors, HASHES))
    repeated = repeated_in_runs(packed.join(likely, "row").mapInArrow(windows, RUNS))
    return packed.join(repeated, "row", "left").mapInArrow(remove, f"`{id_col}` {id_type}, n_words long, n_removed long, kept string")
