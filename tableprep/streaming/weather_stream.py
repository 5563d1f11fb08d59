"""Monthly mean temperatures per station, kept up to date as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.plans import weather
from tableprep.session import scratch_path
from tableprep.sources import schemas
from tableprep.sources.readers import table_stream_path
from tableprep.streaming.sinks import changelog_sink, latest_rows, run_available


def run_monthly_means(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per station, year and month: reading count and mean °F over every reading so far.

    Repeated readings count each time. The running state is (count, sum) per month, so a
    late reading simply updates its month; each batch logs the months it changed. A time
    that can't be read stops the stream before its batch is logged.
    """
    reader = spark.readStream.schema(schemas.WEATHER_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = weather.typed_readings(reader.parquet(source))
    usable = typed.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull())
    sums = usable.groupBy("station", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp_f").alias("_sum")
    )
    q = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_sink(output, ["station", "year", "month"]))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    latest = latest_rows(spark, output, ["station", "year", "month"])
    return latest.select("station", "year", "month", "n", (F.col("_sum") / F.col("n")).alias("mean_f"))


def weather_stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per station from streamed readings."""
    base = scratch_path(spark, "weather_stream_monthly_means")
    return run_monthly_means(spark, table_stream_path(data_dir, "weather_readings"), f"{base}/log", f"{base}/checkpoint")
