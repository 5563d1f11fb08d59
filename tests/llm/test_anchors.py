from __future__ import annotations

import numpy as np
import pyarrow as pa

from tableprep.llm.anchors import POSITION_BITS, RUNS, hash_batches, repeated_in_runs, repeated_positions, run_batches, settle_keys, with_second_hash


def test_equal_first_hashes_of_different_text_do_not_repeat(spark):
    hashes = lambda *h: np.array(h, dtype=np.uint64)
    second = lambda at, *h: with_second_hash(np.array(at), hashes(*h) << np.uint64(POSITION_BITS + 1))
    # Rows 1 and 2 share a task, 3 and 4 have their own. All first hashes are equal but one.
    tasks = [
        [(1, second([5, 6], 10, 11), hashes(7, 7)), (2, second([8, 9], 11, 12), hashes(7, 7))],
        [(3, second([2, 3, 4], 10, 13, 14), hashes(7, 7, 7))],
        [(4, second([0, 1], 11, 14), hashes(7, 8))],
    ]
    found = pa.Table.from_batches([batch for task in tasks for batch in hash_batches(task)])
    rows = repeated_positions(spark.createDataFrame(found.to_pandas()).repartition(3)).collect()
    assert {r.row: sorted(r.positions) for r in rows} == {1: [5, 6], 2: [8], 3: [2], 4: [0]}


def test_neighbours_travel_in_runs_and_are_compared_by_both_hashes(spark):
    hashes = lambda *h: np.array(h, dtype=np.uint64)
    text = lambda row, at, meet, first, second: (row, np.array(at), hashes(*meet), hashes(*first), hashes(*second) << np.uint64(33))
    # Rows 1 and 2 share a task, 3 has its own. Row 3 repeats two strings of row 1, one only by its first hash.
    tasks = [
        [text(1, [5, 6, 7, 9], [4, 4, 4, 4], [20, 21, 22, 23], [1, 2, 3, 4]), text(2, [0, 1], [4, 4], [23, 25], [4, 5])],
        [text(3, [2, 3, 4], [4, 4, 4], [20, 21, 22], [1, 2, 9])],
    ]
    found = pa.Table.from_batches([batch for task in tasks for batch in run_batches(task)])
    assert found.num_rows == 5
    rows = repeated_in_runs(spark.createDataFrame([tuple(r.values()) for r in found.to_pylist()], RUNS).repartition(3)).collect()
    assert {r.row: sorted(r.positions) for r in rows} == {1: [5, 6, 9], 2: [0], 3: [2, 3]}


def test_different_rows_never_share_a_key(spark):
    texts = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 12, "c"), (3, 13, "d"), (3, 13, "d")], "row long, spare long, text string")
    assert sorted(map(tuple, settle_keys(texts).collect())) == [(2, "c"), (3, "d"), (3, "d"), (10, "a"), (11, "b")]
