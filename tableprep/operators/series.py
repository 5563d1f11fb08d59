"""Gap filling along ordered series, with long series split over many tasks.

A series is the rows of one key (a user) ordered by time. Forward fill, backward fill and
linear interpolation only need, for every row, the nearest observed value at or before it
and at or after it. A window over the whole key would put one user's series in one task,
which fails when one user holds a large share of the data. Instead:

1. Rows are dealt out by key and calendar day, so a long series is split into contiguous
   *segments*. Exact copies (same key and order value) land together and are dropped in the
   same step.
2. Windows over (key, segment) give each row its index in the segment and the nearest
   observed neighbours inside the segment.
3. A small table with one row per segment carries row counts (giving global positions) and
   each segment's first and last observation across segment boundaries.

The result is exact and the largest sort any task does is one segment.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_segment"
#: Rows that a task should sort. There are more tasks for more rows, so each needs no more memory.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks should share the rows of ``df``, which are counted for that."""
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / ROWS_PER_TASK))


def _obs(value: str, index: str, order: str) -> Column:
    """An observation as a struct ordered by position; NULL when the value is missing."""
    return F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(index).alias("p"), F.col(value).alias("v"), F.col(order).alias("t")),
    )


def _shift(s: Column, offset: Column) -> Column:
    """Move a segment-local observation to global positions."""
    return F.when(s.isNotNull(), F.struct((s["p"] + offset).alias("p"), s["v"].alias("v"), s["t"].alias("t")))


def fill_frame(df: DataFrame, key: str, order: str, value: str, segment: Column | None = None) -> DataFrame:
    """Number each key's distinct (key, order) rows and find the nearest observations.

    Returns the input columns plus ``seq`` (0-based position in the key's series) and four
    structs ``(p, v, t)`` of position, value and order value: ``prev`` / ``next`` are the
    nearest observed rows at-or-before / at-or-after, ``prev_strict`` / ``next_strict``
    exclude the row itself. A NULL ``value`` is missing. Rows equal in (key, order) are
    treated as copies of one another and kept once.

    Windows run within a key's calendar days, so a key with a third of all rows is spread
    over many tasks. ``segment`` replaces the day by any expression whose text never falls as
    ``order`` rises. It depends on nothing but the row, so one shuffle serves both the rows
    and their summaries. ``df`` is counted when this is called, to size the tasks.
    """
    seg = [key, _PART]
    part = F.to_date(order) if segment is None else segment
    ranged = df.withColumn(_PART, F.coalesce(part.cast("string"), F.lit(""))).repartition(tasks_for(df), *seg).dropDuplicates([*seg, order])
    up = Window.partitionBy(*seg).orderBy(order)
    down = Window.partitionBy(*seg).orderBy(F.col(order).desc())
    before = Window.unboundedPreceding
    local = ranged.withColumn("_li", F.row_number().over(up) - 1)
    o = _obs(value, "_li", order)
    local = local.withColumns({
        "_prev": F.last(o, True).over(up.rowsBetween(before, 0)),
        "_prev_s": F.last(o, True).over(up.rowsBetween(before, -1)),
        # The descending window turns "first observation after" into a running "last".
        "_next": F.last(o, True).over(down.rowsBetween(before, 0)),
        "_next_s": F.last(o, True).over(down.rowsBetween(before, -1)),
    })
    segments = local.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("_n"), F.min(o).alias("_first_obs"), F.max(o).alias("_last_obs")
    )
    ws = Window.partitionBy(key).orderBy(_PART)
    ws_down = Window.partitionBy(key).orderBy(F.col(_PART).desc())
    segments = segments.withColumn("_off", F.coalesce(F.sum("_n").over(ws.rowsBetween(before, -1)), F.lit(0)))
    segments = segments.withColumns({
        "_carry_prev": F.last(_shift(F.col("_last_obs"), F.col("_off")), True).over(ws.rowsBetween(before, -1)),
        "_carry_next": F.last(_shift(F.col("_first_obs"), F.col("_off")), True).over(ws_down.rowsBetween(before, -1)),
    }).select(*seg, "_off", "_carry_prev", "_carry_next")
    joined = local.join(segments, seg)
    off = F.col("_off")
    out = joined.withColumns({
        "seq": off + F.col("_li"),
        "prev": F.coalesce(_shift(F.col("_prev"), off), F.col("_carry_prev")),
        "prev_strict": F.coalesce(_shift(F.col("_prev_s"), off), F.col("_carry_prev")),
        "next": F.coalesce(_shift(F.col("_next"), off), F.col("_carry_next")),
        "next_strict": F.coalesce(_shift(F.col("_next_s"), off), F.col("_carry_next")),
    })
    return out.drop("_li", "_prev", "_prev_s", "_next", "_next_s", "_off", "_carry_prev", "_carry_next", _PART)


def forward_filled(frame: DataFrame, value: str) -> Column:
    """Last observation at or before; leading gaps stay missing."""
    return F.coalesce(F.col(value), F.col("prev.v"))


def backward_filled(frame: DataFrame, value: str) -> Column:
    """Next observation at or after; trailing gaps stay missing."""
    return F.coalesce(F.col(value), F.col("next.v"))


def interpolated(frame: DataFrame, value: str, position: str = "seq") -> Column:
    """Linear in position between the neighbouring observations; leading gaps stay missing,
    trailing gaps take the last observation."""
    p0, v0, p1, v1 = F.col("prev.p"), F.col("prev.v"), F.col("next.p"), F.col("next.v")
    line = v0 + (v1 - v0) * (F.col(position) - p0) / (p1 - p0)
    return (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("next").isNull(), v0)
        .otherwise(line)
    )


def gap_runs(frame: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Maximal runs of consecutive missing values: (key, start_seq, length, leading,
    trailing, minutes), minutes being whole minutes from the observation before the run to
    the one after it. A run is identified by its preceding observation, so runs are found
    with one (partially aggregated) grouping, however long they are."""
    missing = frame.where(F.col(value).isNull())
    runs = missing.groupBy(key, F.coalesce(F.col("prev.p"), F.lit(-1)).alias("_run")).agg(
        F.min("seq").alias("start_seq"),
        F.count(F.lit(1)).alias("length"),
        F.first("prev.t", True).alias("_t0"),
        F.first("next.t", True).alias("_t1"),
        F.max(F.col("next").isNull().cast("int")).alias("_trail"),
    )
    # Whole minutes between the wall-clock times, with no time zone involved.
    seconds = F.timestamp_diff("SECOND", F.col("_t0"), F.col("_t1"))
    return runs.select(
        key, "start_seq", "length",
        (F.col("_run") == -1).alias("leading"),
        (F.col("_trail") == 1).alias("trailing"),
        F.floor(seconds / 60).cast("long").alias("minutes"),
    )
