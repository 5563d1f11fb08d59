"""Book jobs against DuckDB, and density clustering against a brute-force version."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableprep.operators import density
from tableprep.plans import books
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_cleaning_and_fences_match_duckdb(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duck(d)
    assert_same_rows(books.books_ingest(spark, d), con, books.BOOKS_INGEST_SQL)
    assert_same_rows(books.book_type_codes(spark, d), con, books.BOOK_TYPE_CODES_SQL)
    assert_same_rows(books.book_types_first_seen(spark, d), con, books.BOOK_TYPES_FIRST_SEEN_SQL)
    assert_same_rows(books.book_iqr_outliers(spark, d), con, books.BOOK_IQR_OUTLIERS_SQL)
    assert_same_rows(books.book_box_summary(spark, d), con, books.BOOK_BOX_SUMMARY_SQL)
    assert_same_rows(books.book_preview(spark, d), con, books.BOOK_PREVIEW_SQL)
    assert_same_rows(books.book_type_price_profile(spark, d), con, books.BOOK_TYPE_PRICE_PROFILE_SQL)
    assert_same_rows(books.book_repeated_titles(spark, d), con, books.BOOK_REPEATED_TITLES_SQL)


def _brute(points: pd.DataFrame, eps: float, min_samples: int):
    """Neighbour counts, noise and DBSCAN labels by all-pairs distances."""
    out = {}
    for combo, g in points.groupby("combo"):
        ids = g["id"].to_numpy()
        x = np.stack(g["x"].to_numpy())
        d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
        near = d2 <= eps * eps
        counts = near.sum(1)
        core = counts >= min_samples
        # Components of core points (union-find), numbered by smallest core id.
        parent = list(range(len(ids)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i
        for i, j in zip(*np.nonzero(near & core[:, None] & core[None, :])):
            a, b = find(i), find(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
        comp_min = {}
        for i in np.nonzero(core)[0]:
            r = find(i)
            comp_min[r] = min(comp_min.get(r, ids[i]), ids[i])
        order = {r: k for k, r in enumerate(sorted(comp_min, key=lambda r: comp_min[r]))}
        labels = np.full(len(ids), -1)
        for i in np.nonzero(core)[0]:
            labels[i] = order[find(i)]
        for i in np.nonzero(~core)[0]:
            neigh = [labels[j] for j in np.nonzero(near[i] & core)[0]]
            if neigh:
                labels[i] = min(neigh)
        for k, i in enumerate(ids):
            out[(combo, int(i))] = (int(counts[k]), bool(core[k]), int(labels[k]))
    return out


@pytest.mark.parametrize("size,eps", [(2, books.PAIR_EPS), (3, books.TRIPLE_EPS)])
def test_density_matches_brute_force(spark, sf001, size, eps):
    pts = books.combo_points(spark, sf001, size).checkpoint()
    want = _brute(pts.toPandas(), eps, books.MIN_SAMPLES)
    counted = density.neighbour_counts(pts, eps, books.MIN_SAMPLES, size)
    got = {(r["combo"], r["id"]): (r["neighbours"], r["core"]) for r in counted.collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    noise = {(r["combo"], r["id"]) for r in density.noise_points(counted, eps, size).collect()}
    assert noise == {k for k, v in want.items() if v[2] == -1}
    labels = {(r["combo"], r["id"]): r["label"] for r in density.cluster_labels(counted, eps, size).collect()}
    assert labels == {k: v[2] for k, v in want.items()}
    flags = {(r["combo"], r["id"]): r["core"] for r in density.core_flags(pts, eps, books.MIN_SAMPLES, size).collect()}
    assert flags == {k: v[1] for k, v in want.items()}


def test_dbscan_small_case(spark):
    # Points 0, 0, 0, 1, 2, 9 on a line: four core points, one border point, one noise point.
    rows = [("c", i, [float(v)]) for i, v in enumerate([0, 0, 0, 1, 2, 9])]
    pts = spark.createDataFrame(rows, "combo string, id long, x array<double>")
    counted = density.neighbour_counts(pts, 1.0, 4, 1)
    got = {r["id"]: (r["neighbours"], r["core"]) for r in counted.collect()}
    assert got == {0: (4, True), 1: (4, True), 2: (4, True), 3: (5, True), 4: (2, False), 5: (1, False)}
    labels = {r["id"]: r["label"] for r in density.cluster_labels(counted, 1.0, 1).collect()}
    assert labels == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: -1}


def test_crowded_cells_are_split(spark, monkeypatch):
    """Cells far too crowded to compare at once give the same result as all pairs."""
    monkeypatch.setattr(density, "PAIR_WORK", 6)
    rng = np.random.default_rng(5)
    spots = np.concatenate([rng.normal(0, 0.3, (60, 2)), rng.normal(1.6, 0.3, (60, 2)), rng.uniform(-4, 4, (20, 2)), np.zeros((5, 2))])
    pts = spark.createDataFrame([("a+b", i, [float(v) for v in x]) for i, x in enumerate(spots)], "combo string, id long, x array<double>")
    want = _brute(pts.toPandas(), 0.8, 4)
    counted = density.neighbour_counts(pts, 0.8, 4, 2)
    assert {(r["combo"], r["id"]): (r["neighbours"], r["core"]) for r in counted.collect()} == {k: v[:2] for k, v in want.items()}
    labels = {(r["combo"], r["id"]): r["label"] for r in density.cluster_labels(counted, 0.8, 2).collect()}
    assert labels == {k: v[2] for k, v in want.items()}


def test_blocks_of_locations_meet(spark, monkeypatch):
    """Many small blocks give the same counts and labels as all pairs, also at exactly eps."""
    monkeypatch.setattr(density, "BLOCK", 40)
    rng = np.random.default_rng(7)
    spots = np.concatenate([rng.integers(-6, 7, (150, 3)) * 0.25, rng.normal(0, 2.0, (80, 3)), [[900.0, 0.0, 0.0]]])
    rows = [(c, i, [float(v) for v in x]) for c in ("a", "b") for i, x in enumerate(spots)]
    pts = spark.createDataFrame(rows, "combo string, id long, x array<double>")
    want = _brute(pts.toPandas(), 0.75, 4)
    counted = density.neighbour_counts(pts, 0.75, 4, 3)
    assert {(r["combo"], r["id"]): (r["neighbours"], r["core"]) for r in counted.collect()} == {k: v[:2] for k, v in want.items()}
    labels = {(r["combo"], r["id"]): r["label"] for r in density.cluster_labels(counted, 0.75, 3).collect()}
    assert labels == {k: v[2] for k, v in want.items()}


def test_locations_travel_in_blocks(spark):
    """However many neighbours locations have, few rows are sent to be compared."""
    x = np.random.default_rng(1).normal(size=(3000, 2))
    places = spark.createDataFrame(pd.DataFrame({"combo": "c", "x0": x[:, 0], "x1": x[:, 1], "w": 1, "lab": range(3000)}))
    blocks, ranges = density._blocks(places, density.Grid(2, 0.8), "w")
    assert (blocks.count(), ranges) == (1, 1)
    assert blocks.select(F.size("x0")).first()[0] == 3000


def test_outlier_study_consistent(spark, sf001):
    study = books.book_outlier_study(spark, sf001)
    pairs = books.book_density_noise_pairs(spark, sf001).groupBy("id").count()
    joined = study.join(pairs, "id", "left")
    assert joined.where(F.col("noise_pairs") != F.coalesce("count", F.lit(0))).count() == 0
    assert study.where((F.size("iqr_features") == 0) & (F.col("noise_pairs") == 0) & (F.col("noise_triples") == 0)).count() == 0


def test_standardised_features(spark, sf001):
    z = books.book_standardized_features(spark, sf001).toPandas()
    for c in ["z_price", "z_pages", "z_rating", "z_reviews", "z_type"]:
        assert abs(z[c].mean()) < 1e-9
        assert abs(z[c].std(ddof=0) - 1) < 1e-9 or (z[c] == 0).all()


def test_combos_are_all_pairs_and_triples():
    assert len(books.combos(2)) == 10 and len(books.combos(3)) == 10
    assert books.combos(2)[0] == ("Price", "Number_Of_Pages")
    assert list(itertools.combinations(books.FEATURES, 3)) == books.combos(3)


def test_approx_fences_flag_almost_the_same_books(spark, sf001):
    exact = {(r["id"], r["feature"]): r["value"] for r in books.book_iqr_outliers(spark, sf001).collect()}
    approx = books.book_approx_iqr_outliers(spark, sf001).collect()
    found = {(r["id"], r["feature"]) for r in approx}
    assert len(found ^ set(exact)) <= 0.1 * len(exact)
    assert all(not r["lower"] <= r["value"] <= r["upper"] for r in approx)
