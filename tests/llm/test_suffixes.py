from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tableprep.llm import suffixes
from tableprep.llm.suffixes import common_prefixes, remove_repeated_bytes, suffix_array
from tests.llm.made_texts import SCHEMA, random_documents


def plain(docs, length):
    seen, rows = set(), []
    for doc_id, text, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        data, gone = (text or "").encode(), set()
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                gone.update(range(a, a + length))
            seen.add(data[a : a + length])
        runs = sum(i - 1 not in gone for i in gone)
        rows.append((doc_id, len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("length", "anchor", "shard"), [(100, 32, 1 << 22), (20, 7, 1 << 22), (20, 7, 60), (12, 12, 300), (100, 32, 250)])
def test_equals_a_walk_in_order(spark, monkeypatch, length, anchor, shard):
    docs = [d for d in random_documents(length + anchor) if d[:2] != (None, None)]
    df = spark.createDataFrame(docs, SCHEMA).repartition(4)
    judge = suffixes._judge

    def small_shards(batches, size):
        suffixes.SHARD_BYTES = shard
        return judge(batches, size)

    monkeypatch.setattr(suffixes, "_judge", small_shards)
    got = [
        (r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.spans), len(r.spans), bytes(r.kept))
        for r in remove_repeated_bytes(df, length=length, anchor=anchor).collect()
    ]
    assert sorted(got, key=repr) == plain(docs, length)


def test_a_common_phrase_is_not_held_in_one_task():
    rng = random.Random(3)
    size, n = 150, 40_000
    names = ["anchor", "segment", "id", "row", "start", "length"]
    columns = [[7] * n, [rng.randbytes(size) for _ in range(n)], list(range(n)), list(range(n)), [0] * n, [size] * n]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
    passed = 0
    for k, out in enumerate(suffixes._judge((batch.slice(a, 1000) for a in range(0, n, 1000)), 100), 1):
        passed += out.num_rows
        assert passed * size >= min(k * 1000, n) * size - (1 << 22)
    assert passed == n


def test_suffix_order_and_common_prefixes():
    rng = random.Random(2)
    for text in (b"a", b"\x00\x00\x00", b"banana" * 40, bytes(rng.choice(b"ab") for _ in range(900)), b"\x00\xff" * 300 + b"\x00"):
        data = np.frombuffer(text, dtype=np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(data, order, 50, lane=64)
        for k in range(1, len(text)):
            a, b = text[order[k - 1] :], text[order[k] :]
            n = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 50)


def test_repeated_rows_and_empty_table(spark):
    # The text repeats itself after ten bytes, so only those are new. Equal rows are one document.
    twice = spark.createDataFrame([(1, "abcdefghij" * 12, "", 0, 0)] * 3, SCHEMA)
    assert sorted(len(r.kept) for r in remove_repeated_bytes(twice).collect()) == [10, 10, 10]
    copies = spark.createDataFrame([(i, "abcdefghij" * 12, "", 0, 0) for i in (3, 1, 2)], SCHEMA)
    assert {r.doc_id: len(r.kept) for r in remove_repeated_bytes(copies).collect()} == {1: 10, 2: 0, 3: 0}
    assert remove_repeated_bytes(twice.limit(0)).count() == 0
