from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tableprep.llm.manifest import fold, path_digest, prove, row_digest
from tests.llm.made_texts import random_documents


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_digest(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """The root, and the siblings of each leaf from the bottom up."""
    siblings = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(a, min(a + 3, len(leaves))) for a in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    siblings[i] += [leaves[j] for j in run if j != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        leaves = [h(*[leaves[k] for k in run]) for run in runs]
    return leaves[0], siblings


def test_proofs_equal_plain_ones(spark):
    texts = [t for _, t, *_ in random_documents(3)]
    rng = random.Random(3)
    sizes = {None: 1, "": 3, "a": 800, "é": 4, "b": 244, "B": 2}
    rows = [(i, s, rng.choice(texts)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[9], rows[9], (None, "a", None)]
    df = spark.createDataFrame(rows, "tree int, digest string, path string").withColumn("leaf", row_digest("tree", "digest", "path"))
    changed = row_digest("tree", "digest", F.translate("path", "\n", ""))
    proved = prove(df.repartition(4).withColumn("changed", changed), "leaf", "digest", "tree")
    got = proved.select("tree", "leaf", "proof.subroot", "proof.root", path_digest("proof.path"), fold("leaf", "proof.path"), fold("changed", "proof.path") == F.col("proof.root"))

    trees = {}
    for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0))
        leaves = [plain_digest(*r) for r in own]
        trees[s] = own, leaves, *plain_tree(leaves)
    root, tops = plain_tree([t[2] for t in trees.values()])
    want = [
        (r[0], leaf, subroot, root, h(*below, *above), root, "\n" not in (r[2] or ""))
        for (own, leaves, subroot, siblings), above in zip(trees.values(), tops, strict=True)
        for r, leaf, below in zip(own, leaves, siblings, strict=True)
    ]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_single_row_and_empty_table(spark):
    df = spark.createDataFrame([(1, "x", "own")], "doc_id long, source string, proof string").withColumn("leaf", row_digest("doc_id"))
    row = prove(df, "leaf", "source", "doc_id").first()
    assert row.leaf == row.proof.subroot == row.proof.root == plain_digest(1) and row.proof.path == []
    assert prove(df.limit(0), "leaf", "source", "doc_id").count() == 0
