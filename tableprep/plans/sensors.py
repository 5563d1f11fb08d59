"""Phone sensor readings: missing locations, low-battery dropout and gap filling.

Each user's phone reports roughly one reading a minute (battery level and state, raw
latitude and longitude). A user's *series* is their distinct readings ordered by time, and a
reading's position in it (``seq``) is derived from the time, not stored. Latitude is missing
when it is NaN or NULL. Exact repeats of a reading (same user and time) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.missing import nan_to_null
from tableprep.functions.numeric import percent_half_up
from tableprep.operators import series
from tableprep.operators.ranking import approx_quantiles
from tableprep.session import materialize
from tableprep.sources.readers import load
from tableprep.sources.writers import write_by_entity, write_lines, write_table

MEASURES = ["battery_level", "raw_latitude", "raw_longitude", "location_accuracy"]
LOW_BATTERY = 20.0
MIN_LOST = 5
MIN_SHARE = 0.5
# Position windows of the fill comparison: (window number, first seq, last seq), inclusive.
COMPARISON_WINDOWS = [(1, 33, 83), (2, 1700, 1749), (3, 275, 549)]


def normalise(raw: DataFrame) -> DataFrame:
    """Every NaN in the numeric readings spelled NULL; other values unchanged."""
    return raw.select(*[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in raw.columns])


def sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise(load(spark, data_dir, "sensor_minutes"))


def latitude_frame(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    """Every series row with ``seq`` and its nearest observed latitudes on each side.

    Only the columns that the fills need are read, and ``others``.
    """
    rows = sensor_rows(spark, data_dir).select("uuid", "ts", "raw_latitude", *others)
    return series.fill_frame(rows, "uuid", "ts", "raw_latitude")


def sensor_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per series row with its position; NaN spelled NULL; late rows placed by time.

    With ``output`` the table is written partitioned by user, see :func:`write_by_entity`.
    The write replaces the folder as a whole and the content depends only on the input, so a
    stopped run can simply be started again and yields the same table.
    """
    others = ("battery_level", "battery_state", "raw_longitude", "location_accuracy")
    frame = latitude_frame(spark, data_dir, *others).select(
        "uuid", "seq", "ts", "battery_level", "battery_state", "raw_latitude", "raw_longitude", "location_accuracy"
    )
    if output is None:
        return frame
    write_by_entity(frame, output, "uuid", "seq")
    return spark.read.parquet(output)


def _fill_output(frame: DataFrame, filled) -> DataFrame:
    return frame.select("uuid", "seq", F.col("raw_latitude").alias("latitude"), filled.alias("filled"))


def latitude_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing latitudes filled with the last observed latitude before them."""
    frame = latitude_frame(spark, data_dir)
    return _fill_output(frame, series.forward_filled(frame, "raw_latitude"))


def latitude_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing latitudes filled with the next observed latitude after them."""
    frame = latitude_frame(spark, data_dir)
    return _fill_output(frame, series.backward_filled(frame, "raw_latitude"))


def latitude_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing latitudes filled linearly in position between neighbouring observations."""
    frame = latitude_frame(spark, data_dir)
    return _fill_output(frame, series.interpolated(frame, "raw_latitude"))


def latitude_fill_comparison(spark: SparkSession, data_dir: str, side_output: str | None = None) -> DataFrame:
    """Original and the three filled traces side by side in three position windows.

    Fills use the whole series; only the output is cut to the windows. With ``side_output``
    the count of missing latitudes per user is written there as well.
    """
    frame = latitude_frame(spark, data_dir)
    membership = F.filter(
        F.array(*[F.struct(F.lit(w).alias("w"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for w, lo, hi in COMPARISON_WINDOWS]),
        lambda s: (F.col("seq") >= s["lo"]) & (F.col("seq") <= s["hi"]),
    )
    out = frame.select(
        "uuid", "seq", "raw_latitude",
        series.forward_filled(frame, "raw_latitude").alias("forward"),
        series.backward_filled(frame, "raw_latitude").alias("backward"),
        series.interpolated(frame, "raw_latitude").alias("interpolated"),
        F.explode(membership).alias("_w"),
    ).select(
        "uuid", F.col("_w.w").cast("int").alias("window"), "seq", F.col("raw_latitude").alias("original"),
        "forward", "backward", "interpolated",
    )
    if side_output is not None:
        missing = frame.groupBy("uuid").agg(F.count_if(F.col("raw_latitude").isNull()).alias("missing_latitude"))
        write_table(missing, side_output)
    return out


def latitude_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive missing latitudes, its length and whether it touches an end."""
    return series.gap_runs(latitude_frame(spark, data_dir), "uuid", "raw_latitude", "ts")


def latitude_fill_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick each user's most realistic gap filler by how well it fills made gaps.

    Real gaps are runs, so runs are hidden. Each series is cut into stretches as long as the
    user's gaps are on average. First every odd stretch is hidden and then every even one, and
    each method predicts the latitudes hidden there from those shown. The one with the smallest
    mean absolute error is chosen; ties go to interpolation, then forward, then backward fill.
    A user for whom nothing can be compared gets interpolation, with ``held_out`` 0 and missing
    errors.

    Only a stretch's first and last observation can be a neighbour of a hidden one, so
    neighbours are looked up among stretches, not among readings.
    """
    truth, seq = F.col("raw_latitude"), F.col("seq")
    begins = truth.isNull() & (F.coalesce(F.col("prev.p"), F.lit(-1)) == seq - 1)
    frame = materialize(latitude_frame(spark, data_dir).select("uuid", "seq", truth.alias("truth"), begins.alias("gap_begins")), "latitudes")
    gap_length = F.count_if(F.col("truth").isNull()) / F.nullif(F.count_if("gap_begins"), F.lit(0))
    rows = frame.join(frame.groupBy("uuid").agg(F.round(gap_length).cast("long").alias("_gap")), "uuid")
    gap = F.greatest(F.coalesce("_gap", F.lit(1)), F.lit(1))
    rows = rows.select("uuid", "seq", "truth", F.floor(F.col("seq") / gap).alias("stretch"))
    rows = rows.repartition(series.tasks_for(frame), "uuid", "stretch")
    place = F.when(F.col("truth").isNotNull(), F.struct("seq", "truth"))
    ends = rows.groupBy("uuid", "stretch").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    views = ends.select("*", F.explode(F.lit([0, 1])).alias("hidden")).where(F.col("first").isNotNull())
    views = views.select(
        "uuid", "stretch", "hidden",
        F.concat("uuid", F.lit(" "), "hidden").alias("view"),
        F.when(F.col("stretch") % 2 != F.col("hidden"), F.struct("first", "last")).alias("shown"),
    )
    thousands = F.lpad(F.floor(F.col("stretch") / 1000).cast("string"), 19, "0")
    shown = series.fill_frame(materialize(views, "stretches"), "view", "stretch", "shown", thousands).where(F.col("stretch") % 2 == F.col("hidden"))
    neighbours = shown.select("uuid", "stretch", F.col("prev.v.last").alias("before"), F.col("next.v.first").alias("after"))
    pairs = rows.join(neighbours, ["uuid", "stretch"], "left")
    judged = F.col("truth").isNotNull() & F.col("before").isNotNull() & F.col("after").isNotNull()
    share = (F.col("seq") - F.col("before.seq")) / (F.col("after.seq") - F.col("before.seq"))
    line = F.col("before.truth") + (F.col("after.truth") - F.col("before.truth")) * share

    def error(prediction):
        return F.avg(F.when(judged, F.abs(prediction - F.col("truth"))))

    errors = pairs.groupBy("uuid").agg(
        F.count_if(judged).alias("held_out"),
        error(F.col("before.truth")).alias("mae_forward"),
        error(F.col("after.truth")).alias("mae_backward"),
        error(line).alias("mae_interpolated"),
    )
    best = F.least("mae_interpolated", "mae_forward", "mae_backward")
    method = (
        F.when(best.isNull() | (F.col("mae_interpolated") == best), F.lit("interpolated"))
        .when(F.col("mae_forward") == best, F.lit("forward"))
        .otherwise(F.lit("backward"))
    )
    return errors.select("uuid", method.alias("method"), "held_out", "mae_forward", "mae_backward", "mae_interpolated")


# ---------------------------------------------------------------------------------------
# Per-user aggregates (no ordering needed)
# ---------------------------------------------------------------------------------------

def _distinct_readings(rows: DataFrame) -> DataFrame:
    """One row per (uuid, ts) with its number of copies; copies are identical by contract."""
    return rows.groupBy("uuid", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("battery_level", True).alias("battery_level"),
        F.first("raw_latitude", True).alias("raw_latitude"),
    )


def _is_low(c: str = "battery_level"):
    return F.coalesce(F.col(c) < LOW_BATTERY, F.lit(False))


def sensor_location_gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, hours without a location, by the battery's state at the time.

    A clock minute is lost if it has readings and none of them has a location. Minutes
    without readings don't count, as the phone was off.
    """
    rows = sensor_rows(spark, data_dir).select("uuid", "ts", "battery_state", F.col("raw_latitude").isNotNull().alias("located"))
    # These parts of a zone-free time don't depend on the session's time zone.
    minute = [F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), F.minute("ts").alias("minute")]
    minutes = rows.groupBy("uuid", *minute).agg(
        (~F.bool_or("located")).alias("lost"), F.max(F.struct("ts", "battery_state"))["battery_state"].alias("state")
    )
    state = F.when(F.col("state").isin("charging", "discharging", "full"), F.col("state")).otherwise(F.lit("other"))
    hours = {f"{s}_hours": F.count_if(F.col("lost") & (state == s)) / 60 for s in ("charging", "discharging", "full", "other")}
    return minutes.groupBy("uuid").agg(*[h.alias(name) for name, h in hours.items()], (F.count_if("lost") / 60).alias("total_hours"))


def sensor_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: series rows, repeats, missing latitudes and battery levels, low-battery rows, time span."""
    d = _distinct_readings(sensor_rows(spark, data_dir))
    return d.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(F.col("raw_latitude").isNull()).alias("missing_latitude"),
        F.count_if(F.col("battery_level").isNull()).alias("missing_battery"),
        F.count_if(_is_low()).alias("low"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def dropout_counts(readings: DataFrame) -> DataFrame:
    """(uuid, lost, low): low-battery readings, and those of them without a latitude."""
    return readings.groupBy("uuid").agg(
        F.count_if(_is_low() & F.col("raw_latitude").isNull()).alias("lost"),
        F.count_if(_is_low()).alias("low"),
    )


def dropout_users_of(counts: DataFrame) -> DataFrame:
    kept = counts.where((F.col("lost") >= MIN_LOST) & (F.col("lost") >= MIN_SHARE * F.col("low")))
    return kept.withColumn("proportion", F.col("lost") / F.col("low"))


def location_dropout_users(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Users who lose their location during at least half (and at least 5) of their
    low-battery minutes, with a report line each; with ``report``, the lines are written
    there as one text file."""
    users = dropout_users_of(dropout_counts(_distinct_readings(sensor_rows(spark, data_dir))))
    line = F.format_string(
        "UUID: %s | Lost: %d min | Out of: %d min | Proportion: %.2f%%",
        F.col("uuid"), F.col("lost"), F.col("low"), percent_half_up("lost", "low"),
    )
    out = users.select("uuid", "lost", "low", "proportion", line.alias("line"))
    if report is not None:
        write_lines(out, report, ["uuid"])
    return out


def battery_approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th battery-level percentiles per user from one-pass sketches."""
    rows = sensor_rows(spark, data_dir)
    return approx_quantiles(rows, "battery_level", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, by=["uuid"])


def sensor_daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per calendar day (HyperLogLog++, 1% standard error)."""
    rows = load(spark, data_dir, "sensor_minutes")
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.greatest(F.approx_count_distinct("uuid", 0.01), F.lit(1)).alias("users_approx")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_SQL_SERIES = """
WITH d AS (
  -- NaN is tested through its text: DuckDB folds isnan() to false from Parquet statistics.
  SELECT uuid, ts,
         CASE WHEN lower(CAST(raw_latitude AS VARCHAR)) = 'nan' THEN NULL ELSE raw_latitude END AS lat,
         CASE WHEN lower(CAST(battery_level AS VARCHAR)) = 'nan' THEN NULL ELSE battery_level END AS battery,
         count(*) AS copies
  FROM sensor_minutes GROUP BY ALL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts) - 1 AS seq FROM d
)
"""

FORWARD_FILL_SQL = _SQL_SERIES + """
SELECT uuid, seq, lat AS latitude,
       last_value(lat IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM s
"""

BACKWARD_FILL_SQL = _SQL_SERIES + """
SELECT uuid, seq, lat AS latitude,
       first_value(lat IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled
FROM s
"""

INTERPOLATE_SQL = _SQL_SERIES + """
, n AS (
  SELECT *,
    last_value(CASE WHEN lat IS NOT NULL THEN seq END IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
    last_value(lat IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    first_value(CASE WHEN lat IS NOT NULL THEN seq END IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1,
    first_value(lat IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM s
)
SELECT uuid, seq, lat AS latitude,
       CASE WHEN lat IS NOT NULL THEN lat WHEN p0 IS NULL THEN NULL WHEN p1 IS NULL THEN v0
            ELSE v0 + (v1 - v0) * (seq - p0) / (p1 - p0) END AS filled
FROM n
"""

MISSING_AUDIT_SQL = _SQL_SERIES + """
SELECT uuid, count(*) AS rows, CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE lat IS NULL) AS missing_latitude,
       count(*) FILTER (WHERE battery IS NULL) AS missing_battery,
       count(*) FILTER (WHERE battery < 20) AS low, min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY 1
"""

DROPOUT_SQL = _SQL_SERIES + """
, c AS (SELECT uuid, count(*) FILTER (WHERE battery < 20 AND lat IS NULL) AS lost,
               count(*) FILTER (WHERE battery < 20) AS low FROM s GROUP BY 1)
SELECT uuid, lost, low, lost / low AS proportion,
       printf('UUID: %s | Lost: %d min | Out of: %d min | Proportion: %.2f%%', uuid, lost, low,
              CAST(floor((lost * 20000 + low) / (2 * low)) AS DOUBLE) / 100) AS line
FROM c WHERE lost >= 5 AND lost >= 0.5 * low
"""

GAP_RUNS_SQL = _SQL_SERIES + """
, g AS (
  SELECT *, seq - row_number() OVER (PARTITION BY uuid ORDER BY seq) AS grp,
         max(seq) OVER (PARTITION BY uuid) AS last_seq
  FROM s WHERE lat IS NULL
), r AS (
  SELECT uuid, min(seq) AS start_seq, count(*) AS length, max(seq) AS end_seq, any_value(last_seq) AS last_seq
  FROM g GROUP BY uuid, grp
), m AS (SELECT uuid, max(seq) AS max_seq FROM s GROUP BY 1)
SELECT r.uuid, r.start_seq, r.length, r.start_seq = 0 AS leading, r.end_seq = m.max_seq AS trailing,
       CAST(floor(datediff('second', b.ts, a.ts) / 60) AS BIGINT) AS minutes
FROM r JOIN m USING (uuid)
LEFT JOIN s b ON b.uuid = r.uuid AND b.seq = r.start_seq - 1
LEFT JOIN s a ON a.uuid = r.uuid AND a.seq = r.end_seq + 1
"""

SENSOR_INGEST_SQL = """
WITH d AS (
  SELECT DISTINCT ON (uuid, ts) uuid, ts,
         CASE WHEN lower(CAST(battery_level AS VARCHAR)) = 'nan' THEN NULL ELSE battery_level END AS battery_level,
         battery_state,
         CASE WHEN lower(CAST(raw_latitude AS VARCHAR)) = 'nan' THEN NULL ELSE raw_latitude END AS raw_latitude,
         CASE WHEN lower(CAST(raw_longitude AS VARCHAR)) = 'nan' THEN NULL ELSE raw_longitude END AS raw_longitude,
         CASE WHEN lower(CAST(location_accuracy AS VARCHAR)) = 'nan' THEN NULL ELSE location_accuracy END AS location_accuracy
  FROM sensor_minutes
)
SELECT uuid, row_number() OVER (PARTITION BY uuid ORDER BY ts) - 1 AS seq, ts,
       battery_level, battery_state, raw_latitude, raw_longitude, location_accuracy
FROM d
"""

LOCATION_GAP_HOURS_SQL = """
WITH m AS (
  SELECT uuid, date_trunc('minute', ts) AS minute, arg_max(coalesce(battery_state, 'none'), ts) AS state,
         bool_and(raw_latitude IS NULL OR CAST(raw_latitude AS VARCHAR) = 'nan') AS lost
  FROM sensor_minutes GROUP BY 1, 2
)
SELECT uuid, count(*) FILTER (WHERE lost AND state = 'charging') / 60 AS charging_hours,
       count(*) FILTER (WHERE lost AND state = 'discharging') / 60 AS discharging_hours,
       count(*) FILTER (WHERE lost AND state = 'full') / 60 AS full_hours,
       count(*) FILTER (WHERE lost AND state NOT IN ('charging', 'discharging', 'full')) / 60 AS other_hours,
       count(*) FILTER (WHERE lost) / 60 AS total_hours
FROM m GROUP BY uuid
"""
