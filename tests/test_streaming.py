"""Streaming jobs: arrival in several files and runs, restarts, equality with batch jobs."""

from __future__ import annotations

import datetime
import os
import re
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableprep.plans import sensors, weather
from tableprep.sources import schemas
from tableprep.streaming import sensor_stream, weather_stream
from tableprep.streaming.sinks import changelog_sink, latest_rows


def _split_into_arrivals(src: str, dest: str, parts: int, seed: int = 3) -> list[list[str]]:
    """Cut a table into shuffled files (rows arrive out of order and late), grouped into two waves."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    names = []
    for i, idx in enumerate(chunks):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        names.append((name, table.take(idx)))
    half = parts // 2
    return [names[:half], names[half:]]


def _deliver(wave, folder):
    for name, table in wave:
        pq.write_table(table, os.path.join(folder, os.path.basename(name)))


def _same(a, b, cols):
    """Equal as multisets of rows (small inputs, compared on the test's side)."""
    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    got, want = rows(a), rows(b)
    assert len(got) == len(want)
    assert got == want


@pytest.fixture()
def sensor_arrivals(sf0001):
    tmp = tempfile.mkdtemp(prefix="stream-")
    staging, source = os.path.join(tmp, "staging"), os.path.join(tmp, "source")
    os.makedirs(staging)
    os.makedirs(source)
    # Deliver a few rows twice, in different files, as a sender retrying would.
    waves = _split_into_arrivals(os.path.join(sf0001, "sensor_minutes.parquet"), staging, 6)
    name, table = waves[0][0]
    waves[1].append((os.path.join(staging, "retry.parquet"), table.slice(0, 50)))
    return tmp, source, waves


def test_ingest_restarts_without_loss_or_doubles(spark, sf0001, sensor_arrivals):
    tmp, source, waves = sensor_arrivals
    out, ckpt = os.path.join(tmp, "out"), os.path.join(tmp, "ckpt")
    _deliver(waves[0], source)
    sensor_stream.run_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    _deliver(waves[1], source)
    got = sensor_stream.run_ingest(spark, source, out, ckpt, max_files_per_trigger=2)
    want = sensors.sensor_rows(spark, sf0001).dropDuplicates(["uuid", "ts"])
    _same(got, want, [f.name for f in got.schema.fields])


def test_aggregates_equal_batch_results(spark, sf0001, sensor_arrivals):
    tmp, source, waves = sensor_arrivals
    _deliver(waves[0], source)
    for wave in (None, waves[1]):
        if wave:
            _deliver(wave, source)
        hourly = sensor_stream.run_hourly_battery(spark, source, f"{tmp}/h", f"{tmp}/hc", max_files_per_trigger=2)
        dropout = sensor_stream.run_dropout(spark, source, f"{tmp}/d", f"{tmp}/dc", max_files_per_trigger=2)
        fill = sensor_stream.run_forward_fill(spark, source, f"{tmp}/f", f"{tmp}/fc", max_files_per_trigger=2)
    rows = sensors.sensor_rows(spark, sf0001).dropDuplicates(["uuid", "ts"])
    low = F.coalesce(F.col("battery_level") < 20, F.lit(False))
    want_hourly = rows.groupBy("uuid", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(low).alias("low"),
        F.count_if(low & F.col("raw_latitude").isNull()).alias("lost"))
    _same(hourly, want_hourly, ["uuid", "hour_start", "readings", "low", "lost"])
    want_dropout = sensors.location_dropout_users(spark, sf0001)
    _same(dropout, want_dropout, ["uuid", "lost", "low", "proportion"])
    want_fill = sensors.latitude_forward_fill(spark, sf0001)
    _same(fill.select("uuid", "seq", "latitude", "filled"), want_fill, ["uuid", "seq", "latitude", "filled"])


def test_weather_monthly_means_stream(spark, sf0001):
    tmp = tempfile.mkdtemp(prefix="wstream-")
    staging, source = os.path.join(tmp, "staging"), os.path.join(tmp, "source")
    os.makedirs(staging)
    os.makedirs(source)
    waves = _split_into_arrivals(os.path.join(sf0001, "weather_readings.parquet"), staging, 4)
    _deliver(waves[0], source)
    weather_stream.run_monthly_means(spark, source, f"{tmp}/log", f"{tmp}/ckpt", max_files_per_trigger=1)
    _deliver(waves[1], source)
    got = weather_stream.run_monthly_means(spark, source, f"{tmp}/log", f"{tmp}/ckpt", max_files_per_trigger=1)
    r = weather.readings(spark, sf0001)
    want = r.groupBy("station", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.avg("temp_f").alias("mean_f"))
    g = {(x["station"], x["year"], x["month"]): (x["n"], x["mean_f"]) for x in got.collect()}
    w = {(x["station"], x["year"], x["month"]): (x["n"], x["mean_f"]) for x in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0] and g[k][1] == pytest.approx(w[k][1], rel=1e-12)


def test_registered_stream_jobs_run_on_a_table(spark, sf0001):
    got = sensor_stream.sensor_stream_dropout(spark, sf0001)
    _same(got, sensors.location_dropout_users(spark, sf0001), ["uuid", "lost", "low", "proportion"])


def test_a_late_reading_rewrites_its_day_only(spark, tmp_path):
    # Readings made up for the test: two users, ten days, location known on the first only.
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    minute = lambda d, h: datetime.datetime(2015, 7, d, h)
    row = lambda u, t, lat: (u, t, 50.0, "full", lat, lat, 1.0)
    first = [row(u, minute(d, 12), 3.5 if d == 1 else None) for u in "AB" for d in range(1, 11)]
    frame = lambda rows: spark.createDataFrame(rows, schemas.SENSOR_MINUTES).coalesce(1)
    frame(first).write.parquet(source)
    run = lambda: sensor_stream.run_forward_fill(spark, source, work, str(tmp_path / "checkpoint"), snapshot_every=3)
    before = {(r.uuid, r.seq): r.filled for r in run().collect()}
    assert before == {(u, i): 3.5 for u in "AB" for i in range(10)}
    frame([row("A", minute(4, 1), 7.25)]).write.mode("append").parquet(source)
    after = {(r.uuid, r.seq): (r.ts.day, r.filled) for r in run().collect()}
    want = {("B", i): (i + 1, 3.5) for i in range(10)} | {("A", i): (i + 1, 3.5) for i in range(3)}
    assert after == want | {("A", i): (i + (i == 3), 7.25) for i in range(3, 11)}
    written = spark.read.parquet(f"{work}/filled/changes/2").where("batch_id = 1").collect()
    assert {(r.uuid, r.ts) for r in written} == {("A", minute(4, 1)), ("A", minute(4, 12))}
    for hour in (2, 3):  # past a snapshot
        frame([row("B", minute(10, hour), None)]).write.mode("append").parquet(source)
        got = run().where("uuid = 'B'").collect()
        assert {(r.seq, r.filled) for r in got} == {(i, 3.5) for i in range(9 + hour)}
        assert sorted(r.ts for r in got) == [r.ts for r in sorted(got, key=lambda r: r.seq)]


def test_state_is_read_from_the_last_snapshot(spark, tmp_path):
    path = str(tmp_path / "log")
    sink = changelog_sink(path, ["k"], snapshot_every=4)
    batch = lambda b: spark.createDataFrame([(k, b) for k in range(b % 3, 9, 3)], "k int, v int")
    for b in range(11):
        sink(batch(b), b)
    sink(batch(10), 10)  # a batch replayed after a restart changes nothing
    state = latest_rows(spark, path, ["k"])
    assert {r.k: r.v for r in state.collect()} == {k: max(b for b in range(11) if b % 3 == k % 3) for k in range(9)}
    read = {re.search(r"snapshots/\d+|batch_id=\d+", f)[0] for f in state.inputFiles()}  # others aren't even listed
    assert read == {"snapshots/7", "batch_id=8", "batch_id=9", "batch_id=10"}
