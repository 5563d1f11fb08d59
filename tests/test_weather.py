"""Weather jobs against DuckDB and NumPy fits."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.plans import weather
from tests.conftest import assert_near_rank, assert_same_rows, duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_means_match_duckdb(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duck(d)
    assert_same_rows(weather.yearly_mean(spark, d), con, weather.YEARLY_MEAN_SQL)
    assert_same_rows(weather.monthly_mean(spark, d), con, weather.MONTHLY_MEAN_SQL)
    assert_same_rows(weather.decade_month_mean(spark, d), con, weather.DECADE_MONTH_MEAN_SQL)
    assert_same_rows(weather.decade_mean(spark, d), con, weather.DECADE_MEAN_SQL)
    assert_same_rows(weather.first_year_above(spark, d), con, weather.FIRST_YEAR_ABOVE_SQL)
    assert_same_rows(weather.decade_change(spark, d), con, weather.DECADE_CHANGE_SQL)
    assert_same_rows(weather.linear_trend(spark, d), con, weather.LINEAR_TREND_SQL)


def test_fits_match_numpy(spark, sf001):
    pts = weather.decade_points(spark, sf001).toPandas()
    quad = {r["station"]: r for r in weather.quadratic_trend(spark, sf001).collect()}
    fc = weather.trend_forecast(spark, sf001).toPandas()
    r2 = {r["station"]: r for r in weather.trend_r2(spark, sf001).collect()}
    for station, g in pts.groupby("station"):
        if len(g) < 3:
            continue
        x, y = g["x"].to_numpy(), g["y"].to_numpy()
        q = quad[station]
        coeffs = np.polyfit(x - x.mean(), y, 2)
        assert q["c2"] == pytest.approx(coeffs[0], rel=1e-6, abs=1e-9)
        assert q["c1"] == pytest.approx(coeffs[1], rel=1e-6, abs=1e-9)
        assert q["c0"] == pytest.approx(coeffs[2], rel=1e-6)
        lin = np.polyfit(x, y, 1)
        f = fc[fc["station"] == station].sort_values("decade")
        assert f["decade"].iloc[0] == int(x.max()) + 10 and f["decade"].iloc[-1] == 2090
        assert f["linear"].to_numpy() == pytest.approx(np.polyval(lin, f["decade"].to_numpy()), rel=1e-9)
        assert f["quadratic"].to_numpy() == pytest.approx(
            np.polyval(coeffs, f["decade"].to_numpy() - x.mean()), rel=1e-9)
        assert r2[station]["r2_quadratic"] >= r2[station]["r2_linear"] - 1e-12


def test_density_integrates_to_one(spark, sf0001):
    d = weather.decade_density(spark, sf0001).toPandas()
    for _, g in d.groupby(["station", "decade"]):
        g = g.sort_values("k")
        assert len(g) == 200
        assert abs(np.trapezoid(g["density"], g["x"]) - 1) < 0.01


def test_study_and_rank(spark, sf001):
    study = weather.temperature_trend_study(spark, sf001)
    assert study.where(F.col("r2_quadratic") < F.col("r2_linear") - 1e-12).count() == 0
    rank = weather.station_warming_rank(spark, sf001).toPandas()
    for _, row in rank.iterrows():
        assert row["rank"] == 1 + (rank["total_change"] > row["total_change"]).sum()


def test_strict_time_parse_fails_on_junk(spark):
    tmp = tempfile.mkdtemp(prefix="weather-")
    path = os.path.join(tmp, "w.csv")
    with open(path, "w") as f:
        f.write("station,time,Ktemp\nA,2001-01-01 00:00:00,280.0\nA,2001-01-01T01:00:00,281.0\nA,,282.0\n")
    ok = weather.read_weather_file(spark, path)
    assert ok.where(F.col("ts").isNotNull()).count() == 2
    with open(path, "a") as f:
        f.write("A,01/02/2001 00:00,283.0\n")
    with pytest.raises(Exception):
        weather.read_weather_file(spark, path).collect()


def test_monthly_anomaly_matches_duckdb(spark, sf001):
    assert_same_rows(weather.weather_monthly_anomaly(spark, sf001), duck(sf001), weather.MONTHLY_ANOMALY_SQL)


def test_approx_decade_quantiles_lie_near_their_rank(spark, sf001):
    temps = weather.readings(spark, sf001).where("temp_f IS NOT NULL").select("station", "decade", "temp_f").toPandas()
    groups = dict(list(temps.groupby(["station", "decade"])["temp_f"]))
    found = weather.weather_approx_decade_quantiles(spark, sf001).collect()
    assert {(r["station"], r["decade"]) for r in found} == set(groups)
    for r in found:
        for name, p in {"median": 0.5, "p90": 0.9}.items():
            assert_near_rank(r[name], p, groups[r["station"], r["decade"]])
