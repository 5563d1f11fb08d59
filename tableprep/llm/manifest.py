"""A Merkle manifest of a table: one digest for all rows, and a short proof for each row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last
tree. Three neighbours at a time are hashed into their parent, so each inner node is a
record from a digest to its children. A row's proof is what was hashed together with it on
the way to the root. To find it, a request goes down from the root: the digits of the row's
rank say which child to follow, and the children left aside are the proof, in reverse.

Records are stored in blocks of a few levels, each addressed by the digest on its top. All
rows under a block share one request until there, so a tree of any size takes few joins, and
no task sees more than a block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.ranking import with_positions
from tableprep.session import materialize

FANOUT = 3
#: Levels of a block, which so has up to 243 leaves.
LEVELS = 5


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, as lowercase hex: each with its size in bytes, a null as ``-``."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: Column) -> Column:
    firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(nodes, i, FANOUT), ""), 256))


class Tree(NamedTuple):
    """``roots``: (tree, digest). ``blocks``: the stored records, from the leaves upwards."""

    roots: DataFrame
    blocks: list[DataFrame]


def build(leaves: DataFrame) -> Tree:
    """Trees over ``leaves``: (tree, place, digest, item), with places from 0 in each tree.

    A tree of one leaf is that leaf. ``item`` comes back from :func:`descend`.
    """
    counts = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    powers = F.lit([FANOUT**i for i in range(40)])
    heights = materialize(counts.select("tree", F.size(F.filter(powers, lambda p: p < F.col("n"))).alias("height")), "heights")
    tallest = heights.agg(F.max("height")).first()[0] or 0
    nodes, blocks = leaves, []
    for done in range(0, max(tallest, 1), LEVELS):
        block = F.floor(F.col("place") / FANOUT**LEVELS).alias("place")
        content = [c for c in nodes.columns if c != "tree"]
        gathered = nodes.groupBy("tree", block).agg(F.array_sort(F.collect_list(F.struct(*content)), _by_place).alias("nodes"))
        rise = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("height") - done))
        levels = F.aggregate(
            F.array_repeat(F.lit(0), rise),
            F.array(F.col("nodes.digest")),
            lambda below, _: F.concat(below, F.array(_parents(F.element_at(below, -1)))),
        )
        stored = gathered.join(heights, "tree").select("tree", "place", "nodes", levels.alias("levels"))
        blocks.append(materialize(stored.withColumn("digest", F.element_at("levels", -1)[0]), "records"))
        nodes = blocks[-1].select("tree", "place", "digest")
    return Tree(nodes.select("tree", "digest"), blocks)


def _by_place(a: Column, b: Column) -> Column:
    return F.sign(a["place"] - b["place"]).cast("int")


def _aside(_: Column, step: Column) -> Column:
    """The children that the leaf of this ``rank`` leaves aside in a step down from the block's top."""
    level = F.size("levels") - 2 - step
    at = F.floor(F.col("rank") / F.pow(F.lit(FANOUT), level)).cast("int")
    digit = at % FANOUT
    nodes = F.element_at("levels", level + 1)
    return F.struct(
        F.array_join(F.slice(nodes, at - digit + 1, digit), "").alias("left"),
        F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - digit), "").alias("right"),
    )


def descend(requests: DataFrame, tree: Tree) -> DataFrame:
    """(item, digest, path) for each leaf under the roots that ``requests`` ask for.

    ``requests`` holds (tree, digest, path) and any more columns, which stay. The children
    left aside on the way down are added to ``path``, as (left, right) of the one followed.
    """
    requests = requests.withColumn("place", F.lit(0).cast("long"))
    own = [c for c in requests.columns if c not in {"tree", "place", "digest", "path"}]
    for blocks in reversed(tree.blocks):
        found = requests.join(blocks, ["tree", "place", "digest"])
        leaf = found.select("tree", "place", "path", "levels", *own, F.posexplode("nodes").alias("rank", "node"))
        path = F.concat("path", F.transform(F.array_repeat(F.lit(0), F.size("levels") - 1), _aside))
        requests = leaf.select("tree", "node.*", path.alias("path"), *own)
    return requests.drop("tree", "place")


def prove(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with a struct ``proof``: (subroot, root, path).

    ``digest`` names the column with each row's digest, see :func:`row_digest`. Each value of
    ``group`` has a tree of its own, its rows in the order of ``order`` and, where that is
    equal, of their digests. ``subroot`` is its root. The trees' roots, nulls first and then
    by the bytes of their group, make up the tree of ``root``. ``path`` lists the digests to
    the ``left`` and ``right`` on every level from the row to the root, see :func:`fold`.

    Nulls in ``order`` come first. Rows that repeat exactly are leaves of their own. A table
    without rows has no root and gives no rows. A column called ``proof`` is replaced.
    """
    rows = rows.drop("proof")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"),
        F.col(digest).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("item"),
    )
    groups = build(with_positions(leaves, ["tree"], ["key", "digest"], "place").drop("key"))
    tops = groups.roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    whole = build(with_positions(tops, [], ["item"], "place"))
    start = whole.roots.select("tree", "digest", F.col("digest").alias("root"), F.lit([]).cast("array<struct<left:string,right:string>>").alias("path"))
    subroots = descend(start, whole).select(F.col("item").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "path")
    proof = F.struct("subroot", "root", F.reverse("path").alias("path")).alias("proof")
    return descend(subroots, groups).select("item.*", proof)


def fold(digest: Column | str, path: Column | str) -> Column:
    """The root that a row's digest and its ``path`` lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda h, p: F.sha2(F.concat(p["left"], h, p["right"]), 256))


def path_digest(path: Column | str) -> Column:
    """One digest for all digests on a path, from the row to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)
