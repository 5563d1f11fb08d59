"""Exact positions of rows within ordered groups, without putting a group in one task.

``Window.partitionBy(g).orderBy(x)`` sends every row of a group to a single task, so one
group holding a third of the data means one task sorting a third of the data. Here the rows
are range-partitioned on ``(group, order..., tie-breaker)`` instead: Spark samples the keys
and cuts the data into ranges of similar size, so a large group spans many partitions. Each
partition is sorted locally, a tiny table of per-(partition, group) counts gives every
partition's starting rank, and a row's position is that offset plus its index within the
partition. One range shuffle, no single-task window over raw rows.

The range-partitioned rows are written out once (under the session's checkpoint folder)
and both the per-partition counts and the rows are read from that one copy: two separate
evaluations of a range exchange need not cut the same ranges, and the counts must describe
exactly the partitions the rows are in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.session import materialize

_PART = "_part"
_TIE = "_tie"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_positions(
    df: DataFrame,
    by: list[str],
    order: list[str],
    name: str = "pos",
    tie_breaker: str | None = None,
    partitions: int | None = None,
    keep_segment: bool = False,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group, ascending by
    ``order`` (NULLs first, as in Spark's ascending order).

    ``tie_breaker`` names a column that makes the order total. Without one, rows equal in
    ``order`` are told apart by an id taken as the rows are read, so equal rows may take
    their positions in any order, but every position is still assigned exactly once.
    With ``keep_segment`` the range-partition id stays as column ``_part``: rows of one
    group sharing a ``_part`` form one contiguous segment of the group's order.
    """
    by, order = list(by), list(order)
    tie = tie_breaker
    src = df
    if tie is None:
        # Taken directly on the input rows, before any shuffle, so a re-run task sees the
        # same ids; it only breaks ties and spreads equal keys over several ranges.
        tie = _TIE
        src = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort_keys = [*by, *order, tie]
    ranged = materialize(
        src.repartitionByRange(_partitions(df, partitions), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PART, F.spark_partition_id())
        # Row index within the partition: the generated id counts rows in partition order.
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)),
        "positions",
    )
    segments = ranged.groupBy(_PART, *by).agg(
        F.count(F.lit(1)).alias("_seg_n"), F.min("_local").alias("_seg_first")
    )
    w = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1) if by else (
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = segments.withColumn("_offset", F.coalesce(F.sum("_seg_n").over(w), F.lit(0))).drop("_seg_n")
    out = ranged.join(segments, [_PART, *by]).withColumn(
        name, F.col("_offset") + F.col("_local") - F.col("_seg_first")
    )
    drop = ["_local", "_seg_first", "_offset"]
    if tie_breaker is None:
        drop.append(_TIE)
    if not keep_segment:
        drop.append(_PART)
    return out.drop(*drop)


#: A range of values is cut into this many bins at a time.
BINS = 1024
#: Values of one range that are gathered and sorted as an array.
GATHERED = 20_000


def _within(values: DataFrame, ranges: DataFrame, by: list[str]) -> DataFrame:
    """Values with the range they lie in; values in none are left out. Ranges never overlap."""
    inside = F.col("_v").between(F.col("_low"), F.col("_high"))
    return (values.join(ranges, by) if by else values.join(F.broadcast(ranges))).where(inside)


def _narrowed(values: DataFrame, ranges: DataFrame, by: list[str]) -> DataFrame:
    """Cut ``ranges`` into bins and keep those that hold a wanted rank, fitted to their values.

    Rounding never swaps the order of two results, so bins are ranges of their own. Infinite
    values and NaN fall into the outer bins; if there is nothing else, the smallest value
    gets a bin to itself.
    """
    finite = lambda x: F.greatest(F.least(x, F.lit(1.7e308)), F.lit(-1.7e308)) / 2
    low, high = finite(F.col("_low")), finite(F.col("_high"))
    place = (finite(F.col("_v")) - low) / F.nullif(high - low, F.lit(0.0))
    cut = F.coalesce(F.floor(place * (BINS - 1)), (F.col("_v") > F.col("_low")).cast("long"))
    carried = ["n", "_below", "_ranks"]
    bins = _within(values, ranges, by).groupBy(*by, "_low", cut.alias("_bin")).agg(
        F.count(F.lit(1)).alias("_inside"), F.min("_v").alias("_from"), F.max("_v").alias("_to"), *[F.first(c).alias(c) for c in carried]
    )
    earlier = Window.partitionBy(*by, "_low").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("_below", F.col("_below") + F.coalesce(F.sum("_inside").over(earlier), F.lit(0)))
    held = F.filter("_ranks", lambda r: (r >= F.col("_below")) & (r < F.col("_below") + F.col("_inside")))
    return placed.select(
        *by, "n", F.col("_from").alias("_low"), F.col("_to").alias("_high"), "_below", "_inside", held.alias("_ranks")
    ).where(F.size("_ranks") > 0)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: list[str] | None = None,
    gathered: int = GATHERED,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For a group of n non-NULL values sorted v0..v(n-1), quantile p is the value at rank
    (n-1)p, interpolated between its two neighbours (the pandas/NumPy default). Returns one
    row per group with ``n`` and one column per entry of ``probs``.

    The values are neither sorted nor written. Each group starts with the range of all its
    values. Counting per bin tells which bins hold the wanted ranks, and only their values
    are looked at again, until a range has at most ``gathered`` values or a single one. All
    groups and ranks narrow down together; a pass takes a range to about a thousandth.
    """
    by = list(by or [])
    names = list(probs)
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    target = lambda p: (F.col("n") - 1) * F.lit(float(p))
    ends = [F.floor(target(p)).cast("long") for p in probs.values()] + [F.ceil(target(p)).cast("long") for p in probs.values()]
    whole = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_low"), F.max("_v").alias("_high")).where("n > 0")
    ranges = materialize(
        whole.select(*by, "n", "_low", "_high", F.lit(0).cast("long").alias("_below"), F.col("n").alias("_inside"), F.array_distinct(F.array(*ends)).alias("_ranks")),
        "ranges",
    )
    found = []
    single = F.col("_low").eqNullSafe(F.col("_high"))
    wide = ~single & (F.col("_inside") > gathered)
    while not ranges.where(wide).isEmpty():
        found.append(ranges.where(~wide))
        ranges = materialize(_narrowed(values, ranges.where(wide), by), "ranges")
    ranges = reduce(DataFrame.unionByName, [*found, ranges])

    at_rank = lambda get: F.transform("_ranks", lambda r: F.struct(r.alias("rank"), get(r).alias("value")))
    few = _within(values, ranges.where(~single), by).groupBy(*by, "_low").agg(
        F.array_sort(F.collect_list("_v")).alias("_sorted"), *[F.first(c).alias(c) for c in ("n", "_below", "_ranks")]
    )
    few = few.select(*by, "n", at_rank(lambda r: F.get("_sorted", r - F.col("_below"))).alias("_found"))
    known = ranges.where(single).select(*by, "n", at_rank(lambda r: F.col("_low")).alias("_found"))
    ranks = few.unionByName(known).groupBy(*by, "n").agg(F.map_from_entries(F.flatten(F.collect_list("_found"))).alias("_at"))
    below = lambda p: F.element_at("_at", F.floor(target(p)).cast("long"))
    above = lambda p: F.element_at("_at", F.ceil(target(p)).cast("long"))
    between = lambda p: below(p) + (above(p) - below(p)) * (target(p) - F.floor(target(p)))
    return ranks.select(*by, "n", *[between(probs[k]).alias(k) for k in names])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: list[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles in one partial-aggregation pass (Greenwald-Khanna sketches).

    Each returned value is an input value whose rank is within about n/``accuracy`` of
    p·n. Use for very large groups where an exact answer is not required.
    """
    by = list(by or [])
    v = F.col(value).cast("double")
    names = list(probs)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [float(probs[k]) for k in names], accuracy).alias("_qs"),
    )
    return agg.select(*by, "n", *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])
