"""Density-based clustering (DBSCAN semantics) as DataFrame joins over a grid.

A point is *core* when at least ``min_samples`` points (itself and its copies included) lie
within distance ``eps``. Core points within ``eps`` of each other share a cluster; a
non-core point within ``eps`` of a core point is a border point; everything else is noise.

Identical points are first collapsed into one weighted *location*. To find what lies around
each location, bounded blocks of them meet in memory, where groups of close ones are compared
first. Clusters only need to know which cells of a grid are linked:

* each occupied cell meets the occupied cells around it. The extents of their locations show whether
  all of one lie within ``eps`` of all of the other, or none do;
* of the cells left undecided, small ones are compared location by location. If a pair of
  cells would take more than ``PAIR_WORK`` comparisons, both are halved along every axis,
  and their parts meet in the next pass.

So no join key carries more than a bounded number of comparisons for each neighbouring cell,
however crowded a place is, and one plan serves tables of every size. Coordinates and cell
indices are plain columns (``x0``, ``x1``, ...), so every test is generated code.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.components import connected_components
from tableprep.operators.ranking import with_positions
from tableprep.operators.reach import reached
from tableprep.session import materialize, staged

_TOL = 1e-9
#: Comparisons between the locations of two cells beyond which both cells are split.
PAIR_WORK = 16_384
#: Comparisons that one task should make.
TASK_WORK = 1_000_000
#: Locations that are compared in memory with as many others.
BLOCK = 125_000
#: With more blocks than this, blocks grow instead, as each is copied for all others of its combo,
MOST_BLOCKS = 40
#: but only up to this many locations, a few dozen megabytes.
LARGEST_BLOCK = 1_000_000
#: Cells are halved at most this often. What is left then lies within a billionth of eps.
MAX_LEVEL = 30


class Grid:
    """Cells for one dimension and radius; two points of one cell are always within eps."""

    def __init__(self, dims: int, eps: float):
        self.dims, self.eps = dims, eps
        self.side = eps / math.sqrt(dims) * (1 - 1e-6)
        reach = math.ceil(eps / self.side)
        self.offsets = [
            o for o in itertools.product(range(-reach, reach + 1), repeat=dims)
            if self.side * math.sqrt(sum(max(abs(k) - 1, 0) ** 2 for k in o)) <= eps * (1 + _TOL)
        ]
        self.x = self.names("x")

    def names(self, prefix: str) -> list[str]:
        return [f"{prefix}{i}" for i in range(self.dims)]

    def cells(self, prefix: str, level: int = 0) -> list[Column]:
        """The cell of (x*); each level halves the cells of the one before."""
        return [F.floor(F.col(x) / (self.side / 2**level)).cast("long").alias(c) for x, c in zip(self.x, self.names(prefix))]

    def extents(self, locations: DataFrame, prefix: str, level: int) -> DataFrame:
        """Occupied cells with their locations' number and extent."""
        edges = [f(x).alias(f"{prefix}_{n}{i}") for i, x in enumerate(self.x) for n, f in (("lo", F.min), ("hi", F.max))]
        return locations.groupBy("combo", *self.cells(prefix, level)).agg(
            *edges, F.count(F.lit(1)).alias(f"{prefix}_n")
        )

    def apart(self, far: bool) -> Column:
        """Squared distance of the nearest / farthest places in the extents of cells a and b."""
        total = F.lit(0.0)
        for i in range(self.dims):
            ahead, behind = F.col(f"b_lo{i}") - F.col(f"a_hi{i}"), F.col(f"a_lo{i}") - F.col(f"b_hi{i}")
            d = F.greatest(-ahead, -behind) if far else F.greatest(ahead, behind, F.lit(0.0))
            total = total + d * d
        return total


class Pass(NamedTuple):
    """Pairs of cells (a*, b*) of one level: wholly within eps, and to be compared by location."""

    level: int
    within: DataFrame
    undecided: DataFrame
    tasks: int


#: Each coarsest cell is searched by one location of each of its parts, halved this often.
SEARCH_LEVEL = 3


def _searched(pairs: DataFrame, locations: DataFrame, grid: Grid) -> DataFrame:
    """``pairs`` of coarsest cells, marked "within" where a search finds locations within eps.

    Starting from b's extent, the search goes to the nearest location in a, from there to the
    nearest in b, and once more to the nearest in a. It can stop at any pair within eps, as
    one is enough to link two cells. It looks at one location for each part of a cell, so its
    work is bounded for each pair, however crowded the cells are. Where it finds nothing, the
    cells may still be close.
    """
    a, b, eps = grid.names("a"), grid.names("b"), grid.eps
    place = F.struct(*grid.x)
    parts = locations.groupBy("combo", *grid.cells("s", SEARCH_LEVEL)).agg(F.min(place).alias("place"))
    parts = parts.select("combo", *[_root(c, SEARCH_LEVEL).alias(c) for c in grid.names("s")], "place")

    def nearest(found: DataFrame, cell: list[str], gaps: list[Column]) -> DataFrame:
        """The part of each pair's ``cell`` that has the smallest sum of squared ``gaps``."""
        met = found.join(parts.withColumnsRenamed(dict(zip(grid.names("s"), cell))), ["combo", *cell])
        gap = sum((g * g for g in gaps), F.lit(0.0))
        return met.groupBy("combo", *a, *b).agg(F.min_by("place", gap).alias("from"), F.min(gap).alias("gap"))

    outside = [F.greatest(F.col(f"b_lo{i}") - F.col(f"place.{x}"), F.col(f"place.{x}") - F.col(f"b_hi{i}"), F.lit(0.0)) for i, x in enumerate(grid.x)]
    onward = [F.col(f"place.{x}") - F.col(f"from.{x}") for x in grid.x]
    there = nearest(nearest(pairs, a, outside), b, onward)
    back = nearest(there.drop("gap"), a, onward)
    close = back.where(F.col("gap") <= eps**2).select("combo", *a, *b, F.lit("within").alias("found"))
    return pairs.join(close, ["combo", *a, *b], "left").withColumn("fate", F.coalesce("found", "fate")).drop("found")


def _root(cell: str, level: int) -> Column:
    return F.shiftright(cell, level)


def _passes(locations: DataFrame, grid: Grid) -> Iterator[Pass]:
    """Compare the cells of ``locations`` with each other, from coarse to fine.

    Different coarsest cells meet once, not in both orders, and are not followed further when
    some of their parts are known to be within eps.
    """
    a, b = grid.names("a"), grid.names("b")
    offsets = [o for o in grid.offsets if o > (0,) * grid.dims]
    around = F.explode(F.array(*[F.array(*[F.lit(k) for k in o]) for o in offsets]))
    pairs = grid.extents(locations, "a", 0).withColumn("offset", around)
    pairs = pairs.withColumns({t: F.col(c) + F.col("offset")[i] for i, (c, t) in enumerate(zip(a, b))}).drop("offset")
    pairs = pairs.join(grid.extents(locations, "b", 0), ["combo", *b])
    for level in itertools.count():
        work = F.col("a_n") * F.col("b_n")
        split = (work > PAIR_WORK) & F.lit(level < MAX_LEVEL)
        fate = F.when(grid.apart(far=True) <= (grid.eps * (1 - _TOL)) ** 2, "within").when(split, "split").otherwise("compare")
        near = pairs.where(grid.apart(far=False) <= (grid.eps * (1 + _TOL)) ** 2)
        edges = [f"b_{n}{i}" for i in range(grid.dims) for n in ("lo", "hi")]
        near = materialize(near.select("combo", *a, *b, *edges, work.alias("work"), fate.alias("fate")), "density")
        within, rest = near.where("fate = 'within'"), near.where("fate != 'within'")
        if not level:
            near = materialize(_searched(rest, locations, grid), "density")
            within = within.select("combo", *a, *b).unionByName(near.where("fate = 'within'").select("combo", *a, *b))
            rest = near.where("fate != 'within'")
        todo = dict(near.groupBy("fate").agg(F.sum("work")).collect())  # three rows at most
        if level and "within" in todo:
            roots = [_root(c, level).alias(f"r_{c}") for c in (*a, *b)]
            known = within.select("combo", *roots).distinct()
            same = [rest["combo"] == known["combo"], *[_root(c, level) == known[f"r_{c}"] for c in (*a, *b)]]
            rest = rest.join(known, same, "left_anti")
        yield Pass(level, within, rest.where("fate = 'compare'"), 1 + todo.get("compare", 0) // TASK_WORK)
        if "split" not in todo:
            return
        pairs = rest.where("fate = 'split'").select("combo", *a, *b)
        for prefix in ("a", "b"):
            cells = grid.names(prefix)
            parts = grid.extents(locations, prefix, level + 1).withColumns({f"up_{c}": _root(c, 1) for c in cells})
            pairs = pairs.withColumnsRenamed({c: f"up_{c}" for c in cells}).join(parts, ["combo", *[f"up_{c}" for c in cells]])
            pairs = pairs.drop(*[f"up_{c}" for c in cells])


def _close_locations(found: Pass, locations: DataFrame, grid: Grid) -> DataFrame:
    """(combo, x*, t*): locations (x*) and (t*) of undecided cells within eps."""
    a, b = grid.names("a"), grid.names("b")
    ours = locations.select("combo", *grid.x, *grid.cells("a", found.level))
    theirs = locations.select(
        "combo", *grid.cells("b", found.level), *[F.col(x).alias(t) for x, t in zip(grid.x, grid.names("t"))]
    )
    gap = sum(((F.col(x) - F.col(t)) ** 2 for x, t in zip(grid.x, grid.names("t"))), F.lit(0.0))
    # Few bytes but much work: the number of tasks follows the comparisons to be made.
    met = found.undecided.select("combo", *a, *b).join(ours, ["combo", *a]).repartition(found.tasks, "combo", *b)
    return met.join(theirs.hint("shuffle_hash"), ["combo", *b]).where(gap <= grid.eps**2).select("combo", *grid.x, *grid.names("t"))


def _blocks(locations: DataFrame, grid: Grid, value: str) -> tuple[DataFrame, int]:
    """Rows of ``BLOCK`` or more neighbouring locations of a combo, an array for each coordinate and
    one for ``value``, with their extent (lo*, hi*). Also returns the number of ranges cut."""
    total = locations.count()
    ranges = max(1, min(ceil(total / BLOCK), MOST_BLOCKS), ceil(total / LARGEST_BLOCK))
    dealt = locations.repartitionByRange(ranges, "combo", *grid.x).withColumn("block", F.spark_partition_id())
    edges = [f(x).alias(f"{n}{i}") for i, x in enumerate(grid.x) for n, f in (("lo", F.min), ("hi", F.max))]
    rows = dealt.groupBy("combo", "block").agg(F.collect_list(F.struct(*grid.x, F.col(value).alias("value"))).alias("all"), *edges)
    return materialize(rows.withColumns({c: F.col(f"all.{c}") for c in (*grid.x, "value")}).drop("all"), "density"), ranges


def within_reach(probes: DataFrame, targets: DataFrame, grid: Grid, value: str = "w") -> DataFrame:
    """(combo, x*, value): for each probe with targets within eps, their summed weight ``w`` or
    smallest label ``lab``. Both tables hold distinct locations (combo, x*, w, lab).

    Locations travel in blocks, and only whole blocks are copied for each other. So what is
    shuffled doesn't grow with the number of neighbours.
    """
    x, t, eps, smallest = grid.x, grid.names("t"), grid.eps, value == "lab"
    ours, ranges = _blocks(probes, grid, value)
    theirs, _ = _blocks(targets, grid, value)
    places = ours.select("combo", "block", *[F.col(f"{n}{i}").alias(f"a_{n}{i}") for i in range(grid.dims) for n in ("lo", "hi")])
    theirs = theirs.withColumnsRenamed({f"{n}{i}": f"b_{n}{i}" for i in range(grid.dims) for n in ("lo", "hi")}).drop("block")
    near = theirs.join(F.broadcast(places), "combo").where(grid.apart(far=False) <= (eps * (1 + _TOL)) ** 2)
    near = near.select("combo", "block", *[F.col(c).alias(n) for c, n in zip(x, t)], "value")
    # Few bytes but much work: a task for each block, or nearly so.
    tasks = 2 * (ranges + ours.select("combo").distinct().count())
    met = ours.select("combo", "block", *x).repartition(tasks, "combo", "block").join(
        near.repartition(tasks, "combo", "block"), ["combo", "block"]
    )

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for frame in frames:
            for row in frame.to_dict("records"):
                block = row["combo"], row["block"]
                points = np.column_stack([row[c] for c in x])
                values = reached(points, np.column_stack([row[c] for c in t]), row["value"], eps, smallest)
                before = found.get(block, (points, None))[1]
                found[block] = points, values if before is None else (np.minimum if smallest else np.add)(before, values)
        for (combo, _), (points, values) in found.items():
            some = np.isfinite(values) if smallest else values > 0
            yield pd.DataFrame({"combo": combo, **dict(zip(x, points[some].T)), value: values[some].astype("int64")})

    rows = met.mapInPandas(compared, f"combo string, {', '.join(f'{c} double' for c in x)}, {value} long")
    return rows.groupBy("combo", *x).agg((F.min if smallest else F.sum)(value).alias(value))


def _linked_cells(core: DataFrame, grid: Grid) -> DataFrame:
    """(combo, a*, b*): different cells with locations of ``core`` within eps of each other."""
    a, b = grid.names("a"), grid.names("b")
    rows = None
    for step in _passes(core, grid):
        whole = step.within.select("combo", *[_root(c, step.level).alias(c) for c in (*a, *b)])
        close = _close_locations(step, core, grid)
        other = close.select("combo", *grid.cells("a"), *[F.col(t).alias(x) for t, x in zip(grid.names("t"), grid.x)])
        found = whole.unionByName(other.select("combo", *a, *grid.cells("b")))
        rows = found if rows is None else rows.unionByName(found)
    return rows.distinct()


def _locations(points: DataFrame, grid: Grid) -> DataFrame:
    """Distinct coordinates per combo with multiplicity ``w`` and smallest id ``lab``."""
    places = points.groupBy("combo", *grid.x).agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("lab"))
    return materialize(places, "density")


def _placed(points: DataFrame, grid: Grid) -> DataFrame:
    """``points`` with the coordinate array ``x`` as columns x*, written out once.

    Coordinates derived from floating aggregates (means, deviations) can differ in the last
    bit between two evaluations, and later steps match points by their coordinates.
    """
    return materialize(points.withColumns({x: F.col("x")[i] for i, x in enumerate(grid.x)}), "density")


@staged
def neighbour_counts(points: DataFrame, eps: float, min_samples: int, dims: int) -> DataFrame:
    """Per point (combo, id, x): neighbours within eps (itself and copies included) and core."""
    grid = Grid(dims, eps)
    points = _placed(points, grid)
    places = _locations(points, grid)
    counts = within_reach(places, places, grid).select("combo", *grid.x, F.col("w").alias("neighbours"))
    return points.join(counts, ["combo", *grid.x]).withColumn("core", F.col("neighbours") >= min_samples)


@staged
def core_flags(points: DataFrame, eps: float, min_samples: int, dims: int) -> DataFrame:
    """Per point (combo, id, x): ``core`` without counting every neighbourhood.

    A coarsest cell is smaller than the eps-ball, so every point in a cell holding at least
    ``min_samples`` points is core at once. Only points in sparser cells look around, and in
    dense data those are few.
    """
    grid = Grid(dims, eps)
    cell = grid.names("a")
    points = _placed(points, grid)
    places = _locations(points, grid)
    crowds = places.groupBy("combo", *grid.cells("a")).agg(F.sum("w").alias("crowd"))
    in_cells = places.select("*", *grid.cells("a")).join(crowds, ["combo", *cell]).drop(*cell)
    sparse = materialize(in_cells.where(F.col("crowd") < min_samples).drop("crowd"), "density")
    lonely = within_reach(sparse, places, grid).where(F.col("w") < min_samples).select("combo", *grid.x, F.lit(False).alias("core"))
    return points.join(lonely, ["combo", *grid.x], "left").withColumn("core", F.coalesce("core", F.lit(True)))


@staged
def noise_points(counted: DataFrame, eps: float, dims: int) -> DataFrame:
    """Points that are not core and have no core point within eps."""
    grid = Grid(dims, eps)
    others = counted.where(~F.col("core"))
    near_core = within_reach(_locations(others, grid), _locations(counted.where("core"), grid), grid)
    return others.join(near_core, ["combo", *grid.x], "left_anti")


@staged
def cluster_labels(counted: DataFrame, eps: float, dims: int) -> DataFrame:
    """Full DBSCAN labels: (combo, id, label), clusters numbered 0, 1, ... per combo by their
    smallest core id, border points taking the lowest adjacent cluster, noise -1.

    Core points sharing a coarsest cell are always within eps of each other, so cells holding
    core points are the nodes of a graph (named by their smallest core id); two are linked
    when a core point of one lies within eps of a core point of the other. The components of
    that much smaller graph are the clusters, and each component's smallest node id is its
    smallest core id.
    """
    grid = Grid(dims, eps)
    a, b = grid.names("a"), grid.names("b")
    core = _locations(counted.where("core"), grid)
    nodes = materialize(core.groupBy("combo", *grid.cells("a")).agg(F.min("lab").alias("node")), "density")
    ends = nodes.select("combo", *[F.col(c).alias(t) for c, t in zip(a, b)], F.col("node").alias("v"))
    links = _linked_cells(core, grid).join(nodes.withColumnRenamed("node", "u"), ["combo", *a]).join(ends, ["combo", *b])
    found = connected_components(nodes.select("combo", "node"), links.select("combo", "u", "v"), ["combo"])
    found = materialize(found, "density")
    numbered = with_positions(
        found.select("combo", "component").distinct(), ["combo"], ["component"], name="cluster", tie_breaker="component"
    )
    clusters = nodes.join(found, ["combo", "node"]).join(numbered, ["combo", "component"]).select("combo", *a, "cluster")
    in_cells = core.select("combo", *grid.x, "w", *grid.cells("a"))
    labelled = materialize(in_cells.join(clusters, ["combo", *a]).select("combo", *grid.x, "w", F.col("cluster").alias("lab")), "density")
    border = within_reach(_locations(counted.where(~F.col("core")), grid), labelled, grid, "lab")
    labels = labelled.drop("w").unionByName(border).select("combo", *grid.x, F.col("lab").cast("int").alias("label"))
    return counted.select("combo", "id", *grid.x).join(labels, ["combo", *grid.x], "left").select(
        "combo", "id", F.coalesce("label", F.lit(-1)).alias("label")
    )
