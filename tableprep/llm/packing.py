"""Best-fit packing of token pieces into sequences of fixed capacity.

Pieces are handled in rounds from the longest to the shortest. In a round, pieces of one
length look for the tightest gap that takes them (its successor in the order of gaps),
share equal gaps out by rank, and shrink the gaps they fill; what finds no gap opens new
sequences. Pieces of one length are interchangeable, and so are gaps of one size. So the
rounds work on counts, a table that the capacity bounds whatever the number of documents.

Ranks come from a range sort of all pieces by length. Each piece then looks its place up
by (length, rank) where it lies, so a length that a third of all documents share is spread
over as many tasks as its rows need.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.tables import free_name
from tableprep.session import materialize


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as runs of equal gaps.

    A row is (length, first rank, pieces to a gap, first sequence, offset): the piece of
    rank r lies in sequence ``first sequence + (r - first rank) // pieces to a gap``. Rows
    are sorted by length and rank.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs (first sequence, how many)
    rooms: list[int] = []
    opened = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not gaps[room]:
                insort(rooms, room)
            gaps[room].append((first, n))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = gaps[room].pop()
                if not gaps[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            full, rest = divmod(min(left, n * each), each)
            runs.append((length, rank, each, first, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, min(1, rest))
            leave(room, first + full + min(1, rest), n - full - min(1, rest))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with the columns sequence_id and offset: where each row lies.

    Sequences hold at most ``capacity`` tokens and are gapless from offset 0. Rows may
    repeat; each gets a place. Other columns, nulls included, pass through; existing columns
    sequence_id and offset are replaced. A null length, or one outside 1 to ``capacity``,
    raises ValueError. An empty table gives an empty table.
    """
    row, part, rank = (free_name(pieces, c) for c in ("row_id", "part_id", "rank"))
    ranged = pieces.repartitionByRange(F.col(length_col), F.xxhash64(*pieces.columns)).sortWithinPartitions(length_col)
    rows = materialize(ranged.withColumn(row, F.monotonically_increasing_id()).withColumn(part, F.spark_partition_id()), "ranged")
    runs = materialize(rows.groupBy(part, length_col).agg(F.min(row).alias("first"), F.count("*").alias("n")), "runs")
    counts = dict(runs.groupBy(length_col).agg(F.sum("n")).collect())  # a row for each length
    if any(x is None or not 1 <= x <= capacity for x in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = places.value
        scale = 1 << 40
        at = np.searchsorted(runs[:, 0] * scale + runs[:, 1], length.to_numpy() * scale + rank.to_numpy(), side="right") - 1
        ahead = rank.to_numpy() - runs[at, 1]
        return pd.DataFrame(
            {"sequence_id": runs[at, 3] + ahead // runs[at, 2], "offset": runs[at, 4] + ahead % runs[at, 2] * runs[at, 0]}
        )

    # Sorted by length, a task has few lengths: these are no more rows than tasks and lengths together.
    before = Window.partitionBy(length_col).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(part, length_col, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias(rank))
    spot = free_name(pieces, "place")
    placed = rows.join(F.broadcast(starts), [part, length_col]).withColumn(spot, place(F.col(length_col).cast("long"), F.col(rank) + F.col(row)))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, f"{spot}.sequence_id", f"{spot}.offset")
