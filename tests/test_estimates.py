"""Estimates and forecasts against plain pandas and NumPy versions that list every pair."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tableprep.plans import screen_time, sensors, weather
from tests.conftest import assert_same_rows, duck

KEYS = ["_AGEG5YR", "SEX", "_IMPRACE"]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _pairs(brfss, nhis):
    return brfss.dropna(subset=KEYS).merge(nhis.dropna(subset=["SEX"]), on=KEYS)


def _cells(pairs):
    out = {}
    for dimension, key in (("race", "_IMPRACE"), ("sex", "SEX"), ("age", "_AGEG5YR")):
        for code, g in pairs.groupby(key):
            total, cases = len(g), int((g.DIBEV1 == 1).sum())
            out |= {(dimension, code, "total"): total, (dimension, code, "cases"): cases}
            out[dimension, code, "percent"] = (20000 * cases + total) // (2 * total) / 100
    return out


def test_perception_gap(spark, data_dir):
    t = screen_time.participants(spark, data_dir).toPandas()
    actual = t[screen_time.ACTUAL]
    intense = actual >= actual.mean() + actual.std()
    gap = (t[screen_time.PERCEIVED] - actual).dropna()
    got = {r.group: r for r in screen_time.screen_time_perception_gap(spark, data_dir).collect()}
    for group, g in (("all", gap), ("intense", gap[intense[gap.index]]), ("other", gap[~intense[gap.index]])):
        r = got[group]
        assert r.n == len(g) and (r.mean_gap, r.sd_gap, r.under_share) == pytest.approx((g.mean(), g.std(), (g < 0).mean()))
        assert (r.t, r.correlation) == pytest.approx((g.mean() / (g.std() / len(g) ** 0.5), t.loc[g.index, screen_time.ACTUAL].corr(t.loc[g.index, screen_time.PERCEIVED])))
        assert 0 <= r.p <= 1


def test_perception_gap_of_few_or_equal_answers(spark, tmp_path):
    rows = [(1, 2.0, 1.0, "x"), (2, 3.0, 2.0, "x"), (3, 9.0, 8.0, None), (4, None, 1.0, None)]
    schema = f"id long, {screen_time.ACTUAL} double, {screen_time.PERCEIVED} double, phone_system string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "participants.parquet"))
    got = {r.group: r for r in screen_time.screen_time_perception_gap(spark, str(tmp_path)).collect()}
    assert (got["all"].n, got["all"].sd_gap, got["all"].t, got["all"].p) == (3, 0.0, None, None)
    assert (got["intense"].n, got["intense"].sd_gap, got["intense"].t, got["intense"].correlation) == (1, None, None, None)


def test_backtest_sees_earlier_decades_only(spark, data_dir, tmp_path):
    points = weather.decade_points(spark, data_dir).toPandas().sort_values("x")
    got = {r.station: r for r in weather.trend_backtest(spark, data_dir, str(tmp_path / "forecasts")).collect()}
    for station, p in points.groupby("station"):
        x, y = p.x.to_numpy() - 1980, p.y.to_numpy()
        errors = [[np.polyval(np.polyfit(x[:k], y[:k], d), x[k]) - y[k] for d in (1, 2)] for k in range(4, len(x))]
        if errors:
            want = np.sqrt(np.mean(np.square(errors), axis=0))
            r = got.pop(station)
            assert r.forecasts == len(errors) and (r.rmse_linear, r.rmse_quadratic) == pytest.approx(tuple(want))
            assert r.better == ("quadratic" if want[1] < want[0] else "linear")
    assert not got
    assert spark.read.parquet(str(tmp_path / "forecasts")).count() > 0


def test_location_gap_hours(spark, data_dir):
    assert_same_rows(sensors.sensor_location_gap_hours(spark, data_dir), duck(data_dir), sensors.LOCATION_GAP_HOURS_SQL)
