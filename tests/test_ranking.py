"""Exact quantiles against NumPy, for groups that fit into one array and groups that don't."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.operators.ranking import exact_quantiles

PROBS = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 0.999, "top": 1.0}


@pytest.mark.parametrize(("distinct", "gathered"), [(3, 20_000), (1_000_000, 20_000), (3, 5), (1_000_000, 50)])
def test_quantiles_equal_numpy(spark, distinct, gathered):
    rng = np.random.default_rng(distinct)
    groups = {"one": 1, "few": 10, "some": 4_001, "most": 60_000}
    values = {g: rng.integers(0, distinct, n) / 7 for g, n in groups.items()}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("few", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, by=["g"], gathered=gathered).collect()}
    assert set(got) == set(groups)
    for g, vs in values.items():
        assert got[g]["n"] == len(vs)
        assert [got[g][k] for k in PROBS] == pytest.approx(np.quantile(vs, list(PROBS.values())), rel=1e-12)
    whole = exact_quantiles(df, "v", PROBS, gathered=gathered).collect()[0]
    assert [whole[k] for k in PROBS] == pytest.approx(np.quantile(np.concatenate(list(values.values())), list(PROBS.values())), rel=1e-12)


def test_no_values_give_no_rows(spark):
    df = spark.range(3).select(F.lit(None).cast("double").alias("v"))
    assert exact_quantiles(df, "v", PROBS).count() == 0


def test_values_far_apart(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(0, 1, 3000), rng.normal(1e300, 1e285, 500), [-1.7e308, 1.79e308, 0.0, -0.0, 5e-324], np.full(400, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in rng.permutation(values)], "v double")
    probs = {f"p{i}": i / 40 for i in range(41)}
    got = exact_quantiles(df, "v", probs, gathered=10).first()
    assert [got[k] for k in probs] == pytest.approx(np.quantile(values, list(probs.values())), rel=1e-12)
    endless = spark.createDataFrame([(v,) for v in [float("-inf")] * 30 + [1.0] * 50 + [float("inf")] * 30], "v double")
    got = exact_quantiles(endless, "v", {"q1": 0.3, "median": 0.5}, gathered=10).first()
    assert (got.q1, got.median) == (1.0, 1.0)
