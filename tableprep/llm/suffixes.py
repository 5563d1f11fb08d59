"""Remove bytes of documents that belong to a long string found earlier in the collection.

Suffix arrays find repeated strings of any alignment, but one array over all text has no
place to live. So the text is dealt into shards by content. In every ``length`` bytes the
smallest hash of a shorter string (the anchor) decides where they go; equal strings choose
equal anchors and meet in one shard. Anchors that occur once are dropped before any text
moves. Each shard sorts its suffixes (Larsson and Sadakane's refinement), measures common
prefixes (Kasai), and marks all but the earliest of equal strings. An anchor with more text
than a shard holds, such as a common phrase, has its strings dealt out once more, by hashes of
their own, and Spark finds the earliest of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.anchors import BLOCK, HASHES, hash_batches, keyed_texts, packed_texts, range_hashes, repeated_positions, scramble, unpack

#: Bytes of text whose suffixes are sorted together.
SHARD_BYTES = 1 << 20
#: Low bits of a hash that give way to a position, so that the leftmost of equal hashes is least.
PLACE_BITS = 24
#: Segments gathered before they are handed to Spark.
SEGMENT_BATCH = 24 << 20

SEGMENTS = "anchor long, segment binary, id long, row long, start long, length long"
SPANS = "row long, start long, stop long"
#: Spans of repeated strings, and segments (with ``id`` and ``segment``) still to be compared.
JUDGED = f"{SPANS}, id long, segment binary"
STRINGS = "hash long, check long, id long, row long, start long"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in their order.

    Suffixes are first sorted by seven bytes. Each round then sorts only groups that are still
    tied, by the rank of what follows the sorted part, which doubles its length.
    """
    n, done = len(text), 7
    padded = np.concatenate((text.astype(np.int64) + 1, np.zeros(done, dtype=np.int64)))  # the end comes before any byte
    head = np.zeros(n, dtype=np.int64)
    for k in range(done):
        head = head << 9 | padded[k : k + n]
    order = np.argsort(head, kind="stable")
    rank = np.empty(n, dtype=np.int64)  # the first place of a suffix's group
    rank[order] = np.maximum.accumulate(np.where(np.diff(head[order], prepend=-1) != 0, np.arange(n), 0))
    tied = np.arange(n)
    while True:
        group = rank[order[tied]]
        sizes = np.diff(np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group)))
        keep = np.repeat(sizes > 1, sizes)
        tied, group = tied[keep], group[keep]
        if not len(tied):
            return order
        after = order[tied] + done
        follow = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        by = np.argsort(group * (n + 1) + follow + 1, kind="stable")
        order[tied], follow = order[tied][by], follow[by]
        split = (np.diff(group, prepend=-1) != 0) | (np.diff(follow, prepend=-2) != 0)
        rank[order[tied]] = np.maximum.accumulate(np.where(split, tied, 0))
        done *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, lane: int = 512) -> np.ndarray:
    """For each place of a suffix array, the bytes shared with the place before, up to ``most``.

    Kasai's rule: the next suffix in the text shares at most one byte less. The text is cut
    into lanes that take their steps together.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    run = np.zeros(-(-n // lane), dtype=np.int64)
    for step in range(min(lane, n)):
        at = np.arange(step, n, lane)
        other, run = before[at], np.maximum(run[: len(at)] - 1, 0)
        run[other < 0] = 0
        grow = np.flatnonzero(other >= 0)
        while len(grow):
            k = run[grow]
            a, b = at[grow] + k, other[grow] + k
            grow = grow[(k < most) & (np.maximum(a, b) < n) & (text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)])]
            run[grow] += 1
        shared[at] = run
    return shared[order]


class Shard:
    """Distinct segments, the place of each in the collection, and their repeated strings."""

    def __init__(self, segments: list[tuple], length: int):
        # A segment is (bytes, id, row, start): where its earliest copy lies.
        self.length = length
        self.text = np.frombuffer(b"".join(s[0] for s in segments), dtype=np.uint8)
        sizes = np.array([len(s[0]) for s in segments])
        begin = np.cumsum(sizes) - sizes
        strings = sizes - length + 1
        self.owner = np.repeat(np.arange(len(segments)), strings)
        self.offset = np.arange(len(self.owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = begin[self.owner] + self.offset
        place = np.array([s[1:] for s in segments], dtype=np.int64)
        self.id, self.row = place[self.owner, 0], place[self.owner, 1]
        self.start = place[self.owner, 2] + self.offset
        order = suffix_array(self.text)
        group = np.cumsum(common_prefixes(self.text, order, length) < length)
        group_at = np.empty(len(self.text), dtype=np.int64)
        group_at[order] = group
        # Strings that cross from one segment into the next are in no one's list.
        self.group = np.unique(group_at[at], return_inverse=True)[1]
        earliest = np.lexsort((self.start, self.row, self.id, self.group))
        self.repeated = np.ones(len(at), dtype=bool)
        self.repeated[earliest[np.diff(self.group[earliest], prepend=-1) > 0]] = False

    def spans(self) -> Iterator[tuple[int, int, int]]:
        """(row, start, stop) of repeated strings, joined where they overlap in a segment."""
        at = np.flatnonzero(self.repeated)
        if len(at):
            new = np.concatenate(([True], (np.diff(self.owner[at]) > 0) | (np.diff(self.start[at]) > self.length)))
            begin = np.flatnonzero(new)
            end = np.concatenate((begin[1:], [len(at)])) - 1
            yield from zip(self.row[at[begin]].tolist(), self.start[at[begin]].tolist(), (self.start[at[end]] + self.length).tolist(), strict=True)


def anchor_segments(text: bytes, length: int, anchor: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(position, hash, first, last) of the anchors of a text, block by block.

    ``first`` to ``last`` are the starts of the strings of ``length`` bytes that chose it.
    """
    n = len(text) - length + 1
    data = np.frombuffer(text, dtype=np.uint8)
    choices = length - anchor + 1
    for base in range(0, n, BLOCK):
        count = min(BLOCK, n - base)
        at = np.arange(base, base + count + choices - 1)
        hashes = range_hashes(data, at, at + anchor)
        least = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(at), dtype=np.uint64)
        span = 1
        while span < choices:  # minima over ever longer stretches
            step = min(span, choices - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        chosen = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.concatenate((first[1:], [count])) - 1
        yield chosen[first] + base, hashes[chosen[first]], first + base, last + base


def joined(spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(row, start, stop) of spans in order, with those that touch or overlap made one."""
    last = None
    for row, start, stop in sorted(spans):
        if last and last[0] == row and start <= last[2]:
            last = (row, last[1], max(last[2], stop))
        else:
            if last:
                yield last
            last = (row, start, stop)
    if last:
        yield last


def _deal(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The text around repeated anchors; of equal segments in a batch, later ones only as spans."""
    seen: dict[bytes, tuple] = {}
    gone: list[tuple] = []
    held = 0

    def table() -> pa.RecordBatch:
        rows = [(h, s, i, r, a, len(s)) for s, (i, r, a, h) in seen.items()]
        spans = list(joined(gone))
        keys = scramble(np.arange(len(spans), dtype=np.uint64)).view(np.int64).tolist()
        rows += [(k, None, None, r, a, b - a) for k, (r, a, b) in zip(keys, spans, strict=True)]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64(), pa.binary(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "segment", "id", "row", "start", "length"])

    for batch in batches:
        for row, id_, packed, positions in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3), strict=True):
            text, wanted = unpack(packed), np.sort(positions.values.to_numpy())
            id_ = np.iinfo(np.int64).max if id_ is None else id_
            for at, hashes, first, last in anchor_segments(text, length, anchor):
                hit = wanted[np.minimum(np.searchsorted(wanted, at), len(wanted) - 1)] == at
                for h, a, b in zip(hashes[hit].view(np.int64).tolist(), first[hit].tolist(), last[hit].tolist(), strict=True):
                    segment, place = text[a : b + length], (id_, row, a, h)
                    other = seen.setdefault(segment, place)
                    if other is place:
                        held += len(segment)
                    elif other != place:  # else the row is repeated
                        if place < other:
                            seen[segment], place = place, other
                        gone.append((place[1], place[2], place[2] + len(segment)))
                    held += 32
                if held >= SEGMENT_BATCH:
                    yield table()
                    seen, gone, held = {}, [], 0
    yield table()


def _judge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings from segments sorted by anchor; segments of too large a group are passed on."""
    shard: list[tuple] = []  # segments of whole anchor groups
    group: dict[bytes, tuple] = {}
    large = False  # whether part of the group has been passed on
    passed: list[tuple] = []
    spans: list[tuple[int, int, int]] = []
    size = group_size = 0
    anchor = None

    def pass_on() -> None:
        nonlocal group, group_size, large
        passed.extend((row, start, start + len(s), id_, s) for s, (id_, row, start) in group.items())
        group, group_size, large = {}, 0, True

    def finish_group() -> None:
        nonlocal shard, group, large, size, group_size
        if large:
            pass_on()
        elif len(group) > 1:  # equal strings with one anchor lie in different segments
            shard += [(s, *p) for s, p in group.items()]
            size += group_size
        if size >= SHARD_BYTES:
            finish_shard()
        group, large, group_size = {}, False, 0

    def finish_shard() -> None:
        nonlocal shard, size
        if shard:
            spans.extend(Shard(shard, length).spans())
        shard, size = [], 0

    def table() -> pa.RecordBatch:
        columns = list(zip(*[(*span, None, None) for span in spans], *passed, strict=True)) or [()] * 5
        spans.clear()
        passed.clear()
        types = [*[pa.int64()] * 4, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "start", "stop", "id", "segment"])

    for batch in batches:
        for key, segment, id_, row, start, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if segment is None:
                spans.append((row, start, start + n))
                continue
            if key != anchor:
                finish_group()
                anchor = key
            place = (id_, row, start)
            other = group.setdefault(segment, place)
            if other is place:
                group_size += n
                if group_size >= SHARD_BYTES:
                    pass_on()
            elif other != place:  # else the row is repeated
                if place < other:
                    group[segment], place = place, other
                spans.append((place[1], place[2], place[2] + n))
        yield table()
    finish_group()
    finish_shard()
    yield table()


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans among JUDGED rows."""
    for batch in batches:
        yield batch.filter(batch.column(4).is_null()).select(["row", "start", "stop"])


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each string of ``length`` bytes in the segments among JUDGED rows, as two hashes, and its place."""
    for batch in batches:
        batch = batch.filter(batch.column(4).is_valid())
        if not batch.num_rows:
            continue
        row, start, stop, id_ = (c.to_numpy() for c in batch.columns[:4])
        text = np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8)
        sizes = stop - start
        strings = sizes - length + 1
        offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        at = np.repeat(np.cumsum(sizes) - sizes, strings) + offset
        back = len(text) - length - at[::-1]  # the same strings read backwards
        hashes = range_hashes(text, at, at + length), range_hashes(text[::-1], back, back + length)[::-1]
        places = np.repeat(id_, strings), np.repeat(row, strings), np.repeat(start, strings) + offset
        columns = [*(np.ascontiguousarray(h).view(np.int64) for h in hashes), *places]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "check", "id", "row", "start"])


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, anchor: int = 32
) -> DataFrame:
    """(id, n_bytes, spans, kept): each document without strings that occur earlier.

    Texts are compared as UTF-8 bytes. A byte goes if it lies in ``length`` bytes that also
    start earlier: in a document with a smaller id, or further up in the same one. Strings
    may overlap, don't cross documents, and are judged on the input. ``spans`` lists the
    removed stretches (start, stop) in order; ``kept`` has the other bytes, which may no
    longer be whole characters.

    ``id_col`` holds integers; nulls count as the largest. Rows that repeat exactly are one
    document and get one result; different texts with one id come in an order that depends on
    the texts alone. Null texts are empty; empty
    and short ones stay as they are. Other columns are left out. ``anchor`` is the length of
    the strings that decide where text is compared.
    """
    texts = keyed_texts(docs, id_col, text_col)
    packed = packed_texts(texts)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    for at, hashes, _, _ in anchor_segments(text.as_py().encode(), length, anchor):
                        yield row, at, hashes

        return hash_batches(found())

    likely = repeated_positions(texts.select("row", "text").mapInArrow(anchors, HASHES))
    dealt = packed.join(likely, "row").mapInArrow(lambda b: _deal(b, length, anchor), SEGMENTS)
    sorted_ = dealt.repartition("anchor").sortWithinPartitions("anchor")
    # All that follows reads one shuffle, as Python steps take every column of it.
    judged = sorted_.mapInArrow(lambda b: _judge(b, length), JUDGED).repartition("row")
    strings = judged.mapInArrow(lambda b: _strings(b, length), STRINGS).select("hash", "check", F.struct("id", "row", "start").alias("place"))
    first = strings.groupBy("hash", "check").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = strings.join(first, ["hash", "check"]).where("place > first").select("place.row", "place.start", (F.col("place.start") + length).alias("stop"))
    spans = judged.mapInArrow(_known, SPANS).union(later).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, removed, kept = [], [], []
            for packed, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text = unpack(packed)
                runs = [span[1:] for span in joined([(0, s["start"], s["stop"]) for s in spans or []])]
                edges = [0, *(x for run in runs for x in run), len(text)]
                n_bytes.append(len(text))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [batch.column(1), pa.array(n_bytes, pa.int64()), pa.array(removed, span_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_bytes", "spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return packed.join(spans, "row", "left").mapInArrow(
        remove, f"`{id_col}` {id_type}, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary"
    )
