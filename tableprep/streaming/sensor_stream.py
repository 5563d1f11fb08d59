"""Incremental sensor jobs over a folder of arriving Parquet files.

Every job reads the folder as a file stream with the declared schema, drops exact repeats
of a reading (same user and time) with streaming deduplication state, and keeps its
progress under ``checkpoint``: stopping and starting a job again with the same paths
resumes where it stopped, with no reading lost or counted twice. Readings may arrive in any
order and arbitrarily late, so the deduplication state has no watermark and keeps one
entry per distinct reading, spread over the state store's partitions.

Each ``run_*`` function processes what has arrived so far and returns; calling it again
with the same paths picks up the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.calendar import start_of_hour
from tableprep.plans import sensors
from tableprep.session import scratch_path
from tableprep.sources import schemas
from tableprep.sources.readers import table_stream_path
from tableprep.streaming.sinks import ALL_BATCHES, BATCH, SNAPSHOT_EVERY, changelog_sink, latest_rows, newest, read_log, run_available, write_batch


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct readings arriving in ``source``, NaN spelled NULL."""
    reader = spark.readStream.schema(schemas.SENSOR_MINUTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return sensors.normalise(reader.parquet(source)).dropDuplicates(["uuid", "ts"])


def _low():
    return F.coalesce(F.col("battery_level") < sensors.LOW_BATTERY, F.lit(False))


# ---------------------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------------------

def run_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every new distinct reading to the Parquet table ``output`` (exactly once)."""
    q = (
        readings_stream(spark, source, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    run_available(q)
    return spark.read.schema(schemas.SENSOR_MINUTES).parquet(output)


def sensor_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor table into a deduplicated table and return that table."""
    base = scratch_path(spark, "sensor_stream_ingest")
    return run_ingest(spark, table_stream_path(data_dir, "sensor_minutes"), f"{base}/table", f"{base}/checkpoint")


# ---------------------------------------------------------------------------------------
# Aggregates kept up to date
# ---------------------------------------------------------------------------------------

def run_hourly_battery(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user and clock hour: readings, low-battery readings and those without location.

    Late readings update their own hour; each batch logs the hours it changed.
    """
    counts = readings_stream(spark, source, max_files_per_trigger).groupBy(
        "uuid", start_of_hour("ts").alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(_low()).alias("low"),
        F.count_if(_low() & F.col("raw_latitude").isNull()).alias("lost"),
    )
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_sink(output, ["uuid", "hour_start"]))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return latest_rows(spark, output, ["uuid", "hour_start"])


def sensor_stream_hourly_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly battery and location counts per user, from streamed readings."""
    base = scratch_path(spark, "sensor_stream_hourly_battery")
    return run_hourly_battery(spark, table_stream_path(data_dir, "sensor_minutes"), f"{base}/log", f"{base}/checkpoint")


def run_dropout(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Users losing location during most of their low-battery minutes, kept up to date."""
    counts = readings_stream(spark, source, max_files_per_trigger).groupBy("uuid").agg(
        F.count_if(_low() & F.col("raw_latitude").isNull()).alias("lost"),
        F.count_if(_low()).alias("low"),
    )
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_sink(output, ["uuid"]))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return sensors.dropout_users_of(latest_rows(spark, output, ["uuid"])).select("uuid", "lost", "low", "proportion")


def sensor_stream_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-battery location dropout per user, from streamed readings."""
    base = scratch_path(spark, "sensor_stream_dropout")
    return run_dropout(spark, table_stream_path(data_dir, "sensor_minutes"), f"{base}/log", f"{base}/checkpoint")


# ---------------------------------------------------------------------------------------
# Forward fill kept up to date
# ---------------------------------------------------------------------------------------

DAY = ["uuid", "day"]


def _current(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows that no later batch has replaced, with the columns of their day in ``days``.

    A batch writes a user's day anew as a whole, and ``days`` tells which batch did so last.
    """
    return rows.join(days, DAY).where(F.col(BATCH) >= F.col("written")).drop(BATCH, "written")


def _days(log: DataFrame) -> DataFrame:
    return newest(log, DAY).withColumnRenamed(BATCH, "written")


def forward_fill_batch(work: str, snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` function: refill the days of users that the batch has readings for.

    A day is filled on its own: ``place`` counts from its start, and what lies before its
    first observation stays open. How many readings came before, and which value is carried
    in, follows from one summary row per user and day. So a late reading rewrites its user's
    day, and all later days see it through that day's summary.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("uuid", F.to_date("ts").alias("day"), "ts", F.col("raw_latitude").alias("latitude")).persist()
        try:
            rows, days = (read_log(spark, f"{work}/{name}", batch_id) for name in ("filled", "days"))
            readings = new
            if rows is not None and days is not None:
                # Snapshots are sorted by day, so the list lets the scan skip most of them.
                dates = [r.day for r in new.select("day").distinct().collect()]
                touched = _days(days).where(F.col("day").isin(dates)).join(new.select(*DAY).distinct(), DAY, "left_semi")
                stored = _current(rows.where(F.col("day").isin(dates)), touched.select(*DAY, "written"))
                readings = new.unionByName(stored.select(*new.columns))
            up = Window.partitionBy(*DAY).orderBy("ts")
            filled = readings.dropDuplicates([*DAY, "ts"]).select(
                *new.columns,
                (F.row_number().over(up) - 1).alias("place"),
                F.last("latitude", True).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("filled"),
            )

            def state(log: DataFrame) -> DataFrame:
                written = newest(log.select(*DAY, BATCH).distinct(), DAY).withColumnRenamed(BATCH, "written")
                return _current(log, written).repartitionByRange("day", "uuid", "ts").sortWithinPartitions("day", "uuid", "ts")

            write_batch(filled, f"{work}/filled", batch_id, state, snapshot_every)
        finally:
            new.unpersist()
        written = read_log(spark, f"{work}/filled", batch_id + 1).where(F.col(BATCH) == batch_id)
        summary = written.groupBy(*DAY).agg(F.count(F.lit(1)).alias("readings"), F.max_by("filled", "place").alias("last"))
        changelog_sink(f"{work}/days", DAY, snapshot_every)(summary, batch_id)
    return step


def run_forward_fill(
    spark: SparkSession, source: str, work: str, checkpoint: str, max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Forward-filled latitude of every user's series, maintained as readings arrive."""
    q = (
        readings_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(forward_fill_batch(work, snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    earlier = Window.partitionBy("uuid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = _days(read_log(spark, f"{work}/days", ALL_BATCHES)).select(
        *DAY, "written", F.coalesce(F.sum("readings").over(earlier), F.lit(0)).alias("before"), F.last("last", True).over(earlier).alias("carried")
    )
    return _current(read_log(spark, f"{work}/filled", ALL_BATCHES), days).select(
        "uuid", (F.col("before") + F.col("place")).alias("seq"), "ts", "latitude", F.coalesce("filled", "carried").alias("filled")
    )


def sensor_stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled latitude per user, from streamed readings."""
    base = scratch_path(spark, "sensor_stream_forward_fill")
    return run_forward_fill(spark, table_stream_path(data_dir, "sensor_minutes"), f"{base}/work", f"{base}/checkpoint")
