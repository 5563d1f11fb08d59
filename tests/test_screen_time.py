"""Screen-time jobs against DuckDB and hand-checked small cases."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.operators import describe, impute, inference, outliers
from tableprep.plans import screen_time as st
from tests.conftest import assert_same_rows, duck

V = [1, 2, 2.5, 3, 4, 4.5, 11, 30]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_jobs_match_duckdb(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duck(d)
    assert_same_rows(st.screen_time_profile(spark, d), con, st.SCREEN_TIME_PROFILE_SQL)
    assert_same_rows(st.screen_time_iqr_outliers(spark, d), con, st.SCREEN_TIME_IQR_OUTLIERS_SQL)
    assert_same_rows(st.screen_time_missing_audit(spark, d), con, st.SCREEN_TIME_MISSING_AUDIT_SQL)
    assert_same_rows(st.screen_time_impute_mean(spark, d), con, st.IMPUTE_MEAN_SQL)
    assert_same_rows(st.screen_time_impute_median(spark, d), con, st.IMPUTE_MEDIAN_SQL)
    assert_same_rows(st.screen_time_impute_rounded_mode(spark, d), con, st.IMPUTE_ROUNDED_MODE_SQL)
    assert_same_rows(st.screen_time_impute_random_donor(spark, d), con, st.IMPUTE_RANDOM_DONOR_SQL)
    assert_same_rows(st.intense_users(spark, d), con, st.INTENSE_USERS_SQL)
    assert_same_rows(st.missingness_crosstab(spark, d), con, st.MISSINGNESS_CROSSTAB_SQL)


def test_histogram_and_density_properties(spark, sf001):
    h = st.screen_time_histogram(spark, sf001)
    prof = {r["column"]: r["n"] for r in st.screen_time_profile(spark, sf001).collect()}
    sums = {r["column"]: r["s"] for r in h.groupBy("column").agg(F.sum("count").alias("s")).collect()}
    assert sums == prof
    assert h.groupBy("column").count().where("count != 20").count() == 0
    d = st.screen_time_density(spark, sf001).toPandas()
    for _, g in d.groupby("column"):
        g = g.sort_values("k")
        assert len(g) == 200
        assert abs(np.trapezoid(g["density"], g["x"]) - 1) < 0.01


def test_small_cases(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(V)], "id long, value double")
    p = describe.profile(df, []).collect()[0]
    assert p["q1"] == pytest.approx(2.375) and p["q3"] == pytest.approx(6.125)
    assert p["skewness"] == pytest.approx(2.346030, abs=1e-6)
    const = spark.createDataFrame([(i, 5.0) for i in range(5)], "id long, value double")
    assert describe.moments(const, []).collect()[0]["skewness"] == 0.0
    mode = spark.createDataFrame([(float(v),) for v in [3, 3, 1, 1, 2]], "value double")
    assert describe.smallest_mode(mode, []).collect()[0]["mode"] == 1.0
    med = impute.impute_median(spark.createDataFrame([(float(v),) for v in V] + [(None,)], "x double"), "x")
    assert sorted(r[0] for r in med.collect())[4] == 3.5
    z = outliers.standardize(spark.createDataFrame([(float(v),) for v in V], "x double"), {"z": "x"})
    sd = np.std(V)
    assert z.agg(F.max("z")).collect()[0][0] == pytest.approx((30 - np.mean(V)) / sd)
    hist = describe.histogram(spark.createDataFrame([(float(v),) for v in V], "value double"), []).collect()
    assert {r["bin"]: r["count"] for r in hist}[20] == 1
    flags = outliers.sigma_flags(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "value double"), [], inclusive=True)
    assert flags.where("flagged").count() == 1
    flags = outliers.sigma_flags(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "value double"), [], inclusive=False)
    assert flags.where("flagged").count() == 0


def test_chi_square_yates(spark):
    table = spark.createDataFrame(
        [(True, True, 20), (True, False, 5), (False, True, 10), (False, False, 15)], "a boolean, b boolean, n long")
    r = inference.chi_square_independence(table, "a", "b").collect()[0]
    assert r["statistic"] == pytest.approx(6.75)
    assert r["p"] == pytest.approx(0.009375, abs=1e-6)
    assert r["dof"] == 1


def test_t_p_value_critical(spark):
    from tableprep.functions.distributions import chi_square_upper_p, t_two_sided_p

    r = spark.range(1).select(
        t_two_sided_p(F.lit(2.2281), F.lit(10)).alias("t"), chi_square_upper_p(F.lit(3.8415), F.lit(1)).alias("c")
    ).collect()[0]
    assert r["t"] == pytest.approx(0.05, abs=1e-4)
    assert r["c"] == pytest.approx(0.05, abs=1e-4)


def test_t_test_matches_formula(spark, sf001):
    out = {r["column"]: r for r in st.screen_time_vs_published_t_test(spark, sf001).collect()}
    con = duck(sf001)
    for col, n, m, s in con.execute(st.T_TEST_STATS_SQL).fetchall():
        sp2 = ((n - 1) * s * s + 59 * 1.25 ** 2) / (n + 58)
        t = (m - 3.85) / math.sqrt(sp2 * (1 / n + 1 / 60))
        assert out[col]["t"] == pytest.approx(t)
        assert out[col]["dof"] == n + 58
        assert 0 <= out[col]["p"] <= 1


def test_imputation_comparison_names_one_closest(spark, sf001):
    rows = st.screen_time_imputation_comparison(spark, sf001).collect()
    assert sorted(r["method"] for r in rows) == sorted(st.IMPUTATION_METHODS)
    assert sum(r["closest"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["p"], [-ord(c) for c in r["method"]]))
    assert best["closest"]


def test_fills_never_change_observed_values(spark, odd):
    base = st._actual(spark, odd)
    for job in (st.screen_time_impute_mean, st.screen_time_impute_median,
                st.screen_time_impute_rounded_mode, st.screen_time_impute_random_donor):
        filled = job(spark, odd)
        assert filled.count() == base.count()
        joined = base.join(filled.withColumnRenamed("actual", "f"), "id")
        assert joined.where(F.col("actual").isNotNull() & (F.col("actual") != F.col("f"))).count() == 0


def test_random_donor_is_reproducible_and_partition_free(spark, sf001):
    a = st.screen_time_impute_random_donor(spark, sf001, seed=7)
    base = st._actual(spark, sf001).repartition(3)
    b = impute.impute_random_donor(base, "actual", "id", seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_quartiles_rank_error(spark, sf001):
    long = st.long_values(st.participants(spark, sf001)).where("value is not null").toPandas()
    for r in st.screen_time_approx_quartiles(spark, sf001).collect():
        vals = np.sort(long[long["column"] == r["column"]]["value"].to_numpy())
        n = len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = np.nonzero(vals == r[name])[0] + 1
            assert np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_two_sample_t_test_against_formula(spark, sf001):
    import pandas as pd

    rows = st.screen_time_by_phone_t_test(spark, sf001).collect()
    assert {r["column"] for r in rows} == {"actual", "perceived"}
    pdf = st.long_values(st.participants(spark, sf001)).toPandas()
    sys_ = st.participants(spark, sf001).select("id", "phone_system").toPandas()
    pdf = pd.merge(pdf, sys_, on="id")
    for r in rows:
        g = pdf[(pdf["column"] == r["column"]) & pdf["value"].notna()]
        a = g[g["phone_system"] == "iPhone"]["value"].to_numpy()
        b = g[g["phone_system"] == "android"]["value"].to_numpy()
        sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
        t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
        assert r["t"] == pytest.approx(t) and r["dof"] == len(a) + len(b) - 2
        assert 0 <= r["p"] <= 1


def test_density_equals_the_direct_sum(spark):
    rng = np.random.default_rng(5)
    groups = {
        "wide": np.concatenate([rng.lognormal(1, 0.5, 3000), [400.0, -90.0]]),
        "few": np.array([1.0, 1.0, 2.5]),
        "far": np.concatenate([rng.normal(0, 1e-3, 2000), [1e4]]),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("few", None), ("constant", 2.0), ("constant", 2.0), ("one", 1.0)]
    got = describe.kernel_density(spark.createDataFrame(rows, "g string, value double").repartition(5), ["g"]).toPandas()
    assert set(got.g) == set(groups)
    for g, x in groups.items():
        found = got[got.g == g].sort_values("k")
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        direct = np.exp(-(((grid[:, None] - x) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert list(found.k) == list(range(200)) and np.allclose(found.x, grid, rtol=1e-12)
        assert np.allclose(found.density, direct, rtol=1e-9, atol=1e-300)


@pytest.mark.parametrize("values", [[1.0, None, 4.0, 4.04, None, 30.0], [2.0, None], [None, None], [3.0, 3.0]])
def test_moments_of_filled_columns_need_no_copy(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    for fill, impute_all in [(impute.mean_fill, impute.impute_mean), (impute.median_fill, impute.impute_median), (impute.rounded_mode_fill, impute.impute_rounded_mode)]:
        got = impute.moments_when_filled(df, "v", fill(df, "v").select("_fill")).collect()
        want = impute_all(df, "v").agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd")).first()
        assert (got[0].n if got else 0) == want.n
        if want.n:
            assert got[0].mean == pytest.approx(want["mean"]) and got[0].sd == pytest.approx(want.sd)


def test_comparison_writes_its_side_outputs(spark, sf0001, tmp_path):
    rows = {r["method"]: r for r in st.screen_time_imputation_comparison(spark, sf0001, side_outputs=str(tmp_path)).collect()}
    versions = st.imputed_versions(spark, sf0001).groupBy("method").agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    for v in versions.collect():
        r = rows.pop(v["method"])
        assert (r["n"], r["mean"], r["sd"]) == (v["n"], pytest.approx(v["mean"]), pytest.approx(v["sd"]))
    assert not rows
    counts = spark.read.parquet(f"{tmp_path}/histogram").groupBy("method").agg(F.sum("count").alias("n"))
    assert sorted(map(tuple, counts.collect())) == sorted((v["method"], v["n"]) for v in versions.collect())
    assert spark.read.parquet(f"{tmp_path}/density").count() == 5 * 200
