"""Connected components by star contraction, against known answers."""

from __future__ import annotations

import pytest

from tableprep.operators.components import connected_components


def test_long_chain_and_isolated_nodes(spark):
    # A 60-node path shuffled in id order, a triangle, and two nodes without edges.
    chain = [(3 * i + 7) % 61 + 100 for i in range(60)]
    edges = [("g", chain[i], chain[i + 1]) for i in range(59)]
    edges += [("g", 5, 9), ("g", 9, 7), ("h", 5, 6)]
    nodes = sorted({n for _, a, b in edges for n in (a, b)})
    node_rows = [("g", n) for n in nodes if n != 6] + [("g", 1), ("g", 2), ("h", 5), ("h", 6)]
    e = spark.createDataFrame(edges, "grp string, u long, v long")
    n = spark.createDataFrame(node_rows, "grp string, node long")
    got = {(r["grp"], r["node"]): r["component"] for r in connected_components(n, e, ["grp"]).collect()}
    assert all(got[("g", c)] == min(chain) for c in chain)
    assert got[("g", 9)] == 5 and got[("g", 7)] == 5 and got[("g", 5)] == 5
    assert got[("g", 1)] == 1 and got[("g", 2)] == 2
    assert got[("h", 5)] == 5 and got[("h", 6)] == 5


def test_same_path_in_two_groups(spark):
    path = [(7 * i) % 41 for i in range(41)][:40]
    edges = [(g, a, b) for g in ("g", "h") for a, b in zip(path, path[1:])]
    e = spark.createDataFrame(edges, "grp string, u long, v long")
    n = e.selectExpr("grp", "u node").union(e.selectExpr("grp", "v node")).distinct()
    got = {(r["grp"], r["component"]) for r in connected_components(n, e, ["grp"]).collect()}
    assert got == {("g", min(path)), ("h", min(path))}


def test_raises_when_rounds_run_out(spark):
    e = spark.createDataFrame([(i, i + 1) for i in range(30)], "u long, v long")
    with pytest.raises(RuntimeError):
        connected_components(e.selectExpr("u node"), e, max_rounds=0)
