"""Sensor jobs against DuckDB, with small hand-built series."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableprep.operators import series
from tableprep.plans import sensors
from tableprep.sources.writers import write_by_entity
from tests.conftest import assert_near_rank, assert_same_rows, duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_fills_match_duckdb(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duck(d)
    assert_same_rows(sensors.latitude_forward_fill(spark, d), con, sensors.FORWARD_FILL_SQL)
    assert_same_rows(sensors.latitude_backward_fill(spark, d), con, sensors.BACKWARD_FILL_SQL)
    assert_same_rows(sensors.latitude_interpolate(spark, d), con, sensors.INTERPOLATE_SQL)
    assert_same_rows(sensors.latitude_gap_runs(spark, d), con, sensors.GAP_RUNS_SQL)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_aggregates_match_duckdb(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duck(d)
    assert_same_rows(sensors.sensor_missing_audit(spark, d), con, sensors.MISSING_AUDIT_SQL)
    assert_same_rows(sensors.location_dropout_users(spark, d), con, sensors.DROPOUT_SQL)


#: Ways to cut a series into segments, from one segment to one for each minute.
SEGMENTS = {"all": "'x'", "hour": "date_format(ts, 'yyyyMMddHH')", "minute": "date_format(ts, 'yyyyMMddHHmm')", "day": "to_date(ts)"}


def _series(spark, lats, segment):
    base = dt.datetime(2016, 1, 1)
    rows = [("u", base + dt.timedelta(minutes=i), v) for i, v in enumerate(lats)]
    rows += [("u", base + dt.timedelta(minutes=1), lats[1])]  # an exact copy of one reading
    df = spark.createDataFrame(rows, "uuid string, ts timestamp_ntz, lat double")
    return series.fill_frame(df, "uuid", "ts", "lat", F.expr(SEGMENTS[segment]))


def test_long_tables_are_filled_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 10)
    frame = _series(spark, [float(i) for i in range(299)], "minute")
    assert frame.rdd.getNumPartitions() == 30
    assert frame.count() == 299


@pytest.mark.parametrize("segment", ["all", "hour", "minute", "day"])
def test_interpolation_small_case_across_segments(spark, segment):
    lats = [None, 1.0, None, None, 4.0, None]
    frame = _series(spark, lats, segment)
    got = frame.select("seq", series.interpolated(frame, "lat").alias("i"),
                       series.forward_filled(frame, "lat").alias("f"),
                       series.backward_filled(frame, "lat").alias("b")).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(6))
    assert [r["i"] for r in got] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert [r["f"] for r in got] == [None, 1.0, 1.0, 1.0, 4.0, 4.0]
    assert [r["b"] for r in got] == [1.0, 1.0, 4.0, 4.0, 4.0, None]


def test_results_do_not_depend_on_segments(spark, sf001):
    rows = sensors.sensor_rows(spark, sf001)
    a = series.fill_frame(rows, "uuid", "ts", "raw_latitude", F.expr(SEGMENTS["all"]))
    b = series.fill_frame(rows, "uuid", "ts", "raw_latitude", F.expr(SEGMENTS["hour"]))
    cols = ["uuid", "seq", "prev", "next", "prev_strict", "next_strict"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_comparison_windows_and_choice(spark, sf001):
    comp = sensors.latitude_fill_comparison(spark, sf001)
    bad = comp.where(~(F.col("seq").between(33, 83) & (F.col("window") == 1)
                       | F.col("seq").between(1700, 1749) & (F.col("window") == 2)
                       | F.col("seq").between(275, 549) & (F.col("window") == 3)))
    assert bad.count() == 0
    choice = sensors.latitude_fill_choice(spark, sf001)
    assert choice.where(~F.col("method").isin("forward", "backward", "interpolated")).count() == 0
    assert choice.count() == sensors.sensor_rows(spark, sf001).select("uuid").distinct().count()


def test_fill_choice_follows_the_series(spark, tmp_path):
    # Readings made up for the test: a steady walk, a user who stands still and then jumps, one never located.
    start = dt.datetime(2016, 1, 1)
    rows = []
    for i in range(120):
        gap = i % 12 in (5, 6, 7)
        rows.append(("walk", start + dt.timedelta(minutes=i), None if gap else 0.1 * i))
        rows.append(("lost", start + dt.timedelta(minutes=i), None))
    raw = spark.createDataFrame(rows, "uuid string, ts timestamp_ntz, raw_latitude double")
    for c in ("battery_level", "raw_longitude", "location_accuracy"):
        raw = raw.withColumn(c, F.lit(None).cast("double"))
    raw.withColumn("battery_state", F.lit("full")).write.parquet(str(tmp_path / "sensor_minutes.parquet"))
    got = {r["uuid"]: r for r in sensors.latitude_fill_choice(spark, str(tmp_path)).collect()}
    assert got["walk"]["method"] == "interpolated" and got["walk"]["mae_interpolated"] < 1e-9 < got["walk"]["mae_forward"]
    assert got["lost"]["method"] == "interpolated" and got["lost"]["held_out"] == 0


def test_fill_choice_hides_every_stretch_once(spark, tmp_path):
    # A walk made up for the test, with gaps of one to five readings.
    rng = random.Random(4)
    values, missing = [], 0
    for _ in range(400):
        missing = missing - 1 if missing > 0 else rng.choice([0, 0, 0, 0, rng.randrange(1, 6)])
        values.append(None if missing else rng.gauss(50, 3))
    start = dt.datetime(2016, 5, 1, 22)
    raw = spark.createDataFrame([("a", start + dt.timedelta(minutes=i), v) for i, v in enumerate(values)], "uuid string, ts timestamp_ntz, raw_latitude double")
    for c in ("battery_level", "raw_longitude", "location_accuracy"):
        raw = raw.withColumn(c, F.lit(None).cast("double"))
    raw.withColumn("battery_state", F.lit("full")).write.parquet(str(tmp_path / "sensor_minutes.parquet"))
    got = sensors.latitude_fill_choice(spark, str(tmp_path)).first()
    runs = [len(list(g)) for empty, g in itertools.groupby(values, lambda v: v is None) if empty]
    gap = round(sum(runs) / len(runs))
    errors = []
    for i, v in enumerate(values):
        shown = [j for j, w in enumerate(values) if w is not None and (j // gap - i // gap) % 2]
        before, after = [j for j in shown if j < i], [j for j in shown if j > i]
        if v is not None and before and after:
            a, b = before[-1], after[0]
            line = values[a] + (values[b] - values[a]) * (i - a) / (b - a)
            errors.append([abs(x - v) for x in (values[a], values[b], line)])
    assert got["held_out"] == len(errors) > 200
    assert [got["mae_forward"], got["mae_backward"], got["mae_interpolated"]] == pytest.approx([sum(e) / len(errors) for e in zip(*errors)])


def test_approx_percentiles_lie_near_their_rank(spark, sf001):
    levels = sensors.sensor_rows(spark, sf001).where("battery_level IS NOT NULL").select("uuid", "battery_level").toPandas()
    groups = dict(list(levels.groupby("uuid")["battery_level"]))
    found = sensors.battery_approx_percentiles(spark, sf001).collect()
    assert {r["uuid"] for r in found} == set(groups)
    for r in found:
        for name, p in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert_near_rank(r[name], p, groups[r["uuid"]])


def test_approx_jobs_are_close(spark, sf001):
    days = sensors.sensor_daily_users_approx(spark, sf001).toPandas()
    con = duck(sf001)
    exact = dict(con.execute("SELECT CAST(ts AS DATE), count(DISTINCT uuid) FROM sensor_minutes GROUP BY 1").fetchall())
    assert len(days) == len(exact)
    for _, r in days.iterrows():
        assert abs(r["users_approx"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_files_follow_rows_not_users(spark, tmp_path):
    small = spark.range(3000).select(F.format_string("u%04d", F.col("id") % 1000).alias("user"), "id")
    rows = small.unionByName(spark.range(9000).select(F.lit("u0500x").alias("user"), "id")).repartition(8)
    write_by_entity(rows, str(tmp_path / "t"), "user", "id", rows_per_file=2000)
    ranges = []
    for file in (tmp_path / "t").glob("*.parquet"):
        meta = pq.read_metadata(file)
        user = meta.row_group(0).column(0).statistics
        ranges.append((meta.num_rows, user.min, user.max))
    assert sum(n for n, *_ in ranges) == 12_000
    assert max(n for n, *_ in ranges) <= 2000 and len(ranges) <= 8 + 12_000 // 2000
    assert sum(low <= "u0007" <= high for _, low, high in ranges) == 1
    assert sum(low <= "u0500x" <= high for _, low, high in ranges) >= 5
    assert spark.read.parquet(str(tmp_path / "t")).exceptAll(rows).count() == 0


def test_ingest_writes_the_same_table_again(spark, sf0001, tmp_path):
    plain = sensors.sensor_ingest(spark, sf0001)
    for _ in range(2):
        written = sensors.sensor_ingest(spark, sf0001, output=str(tmp_path / "sensors"))
        assert written.columns == plain.columns and written.count() == plain.count()
        assert written.exceptAll(plain).count() == 0
