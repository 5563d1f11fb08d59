"""Temperature history per weather station: calendar means, decade warming and trends.

Readings are hourly Kelvin temperatures with a text timestamp. Every job parses the time
(two layouts), converts to Fahrenheit and keys readings by station, year, month and decade.
Decade means are means of all readings in the decade (not of yearly means), and each decade
with readings is one point of the per-station trend fits, however many years it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.calendar import decade, month_name, parse_time_strict
from tableprep.functions.missing import nan_to_null
from tableprep.functions.numeric import kelvin_to_fahrenheit
from tableprep.operators import describe, trend
from tableprep.operators.ranking import approx_quantiles, with_positions
from tableprep.session import materialize
from tableprep.sources import schemas
from tableprep.sources.readers import load, read_table
from tableprep.sources.writers import write_table

THRESHOLD_F = 55.0
FORECAST_END = 2100  # forecasts run up to, not including, this decade


def typed_readings(raw: DataFrame) -> DataFrame:
    """(station, ts, ktemp, temp_f, year, month, decade) for every raw reading.

    A time in neither accepted layout fails the job; a missing one stays missing.
    """
    typed = raw.select("station", parse_time_strict("time").alias("ts"), nan_to_null("Ktemp").alias("ktemp"))
    return typed.withColumns({
        "temp_f": kelvin_to_fahrenheit("ktemp"),
        "year": F.year("ts").cast("int"),
        "month": F.month("ts").cast("int"),
        "decade": decade(F.year("ts")),
    })


def weather_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parsed readings; a time in neither accepted layout fails the job."""
    df = typed_readings(load(spark, data_dir, "weather_readings"))
    if output is None:
        return df
    write_table(df, output)
    return spark.read.parquet(output)


def read_weather_file(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The readings as delivered (CSV with a header), parsed strictly."""
    df = typed_readings(read_table(spark, path, "csv", schemas.WEATHER_READINGS, allowed=("csv",)))
    if output is not None:
        write_table(df, output)
    return df


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a time and a temperature; repeats kept. An unreadable time fails the job."""
    typed = typed_readings(load(spark, data_dir, "weather_readings"))
    return typed.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull())


# ---------------------------------------------------------------------------------------
# Calendar means
# ---------------------------------------------------------------------------------------

def _means(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("temp_f").alias("mean_f"))


def monthly_mean_for_year(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Monthly means of each station for one year (default: the earliest year in the data)."""
    r = readings(spark, data_dir)
    if year is None:
        chosen = r.agg(F.min("year").alias("_year"))
        r = r.join(F.broadcast(chosen), F.col("year") == F.col("_year")).drop("_year")
    else:
        r = r.where(F.col("year") == year)
    out = _means(r, ["station", "month"])
    return out.select("station", "month", month_name("month").alias("month_name"), "n", "mean_f")


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each calendar month over all years, per station."""
    out = _means(readings(spark, data_dir), ["station", "month"])
    return out.select("station", "month", month_name("month").alias("month_name"), "n", "mean_f")


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per station and year."""
    return _means(readings(spark, data_dir), ["station", "year"])


def first_year_above_of(yearly: DataFrame, threshold: float = THRESHOLD_F) -> DataFrame:
    first = yearly.groupBy("station").agg(
        F.min(F.when(F.col("mean_f") > threshold, F.struct("year", "mean_f"))).alias("_f")
    )
    return first.select("station", F.col("_f.year").alias("year"), F.col("_f.mean_f").alias("mean_f"))


def first_year_above(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD_F) -> DataFrame:
    """Per station, the first year whose mean is strictly above ``threshold`` °F (NULL if none)."""
    return first_year_above_of(yearly_mean(spark, data_dir), threshold)


def decade_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile of each decade: mean per station, decade and month."""
    return _means(readings(spark, data_dir), ["station", "decade", "month"])


def decade_means_of(r: DataFrame) -> DataFrame:
    return r.groupBy("station", "decade").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("year").cast("int").alias("years"),
        F.avg("temp_f").alias("mean_f"),
    )


def decade_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per station and decade over raw readings, with reading and year counts."""
    return decade_means_of(readings(spark, data_dir))


def decade_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each station-decade's temperatures, each normalised on its own."""
    r = readings(spark, data_dir).select("station", "decade", F.col("temp_f").alias("value"))
    return describe.kernel_density(r, ["station", "decade"], points=200)


# ---------------------------------------------------------------------------------------
# Decade warming
# ---------------------------------------------------------------------------------------

def decade_changes_of(decades: DataFrame) -> DataFrame:
    """Change from the previous decade present, and per year. One station's decades form a
    handful of rows, so the window over them is small."""
    w = Window.partitionBy("station").orderBy("decade")
    change = F.col("mean_f") - F.lag("mean_f").over(w)
    return decades.select("station", "decade", "mean_f", change.alias("change")).withColumn("rate", F.col("change") / 10)


def decade_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade-to-decade change of mean temperature per station."""
    return decade_changes_of(decade_mean(spark, data_dir))


def change_summary_of(changes: DataFrame) -> DataFrame:
    return changes.groupBy("station").agg(
        (F.max_by("mean_f", "decade") - F.min_by("mean_f", "decade")).alias("total"),
        F.avg("change").alias("mean_change"),
        F.max("change").alias("max_change"),
        F.min("change").alias("min_change"),
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall warming (last minus first decade) and the mean, largest and smallest change."""
    return change_summary_of(decade_change(spark, data_dir))


def station_warming_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by last-minus-first decade warming (ties share a rank).

    The rank is 1 + the number of stations with larger warming, computed with the
    distributed positions operator instead of one global window.
    """
    d = decade_mean(spark, data_dir)
    per = d.groupBy("station").agg(
        F.count(F.lit(1)).alias("_k"),
        (F.max_by("mean_f", "decade") - F.min_by("mean_f", "decade")).alias("total_change"),
    ).where(F.col("_k") >= 2).drop("_k")
    ordered = with_positions(per.withColumn("_neg", -F.col("total_change")), [], ["_neg"], name="_pos")
    first = ordered.groupBy("_neg").agg(F.min("_pos").alias("_first"))
    return ordered.join(first, "_neg").select("station", "total_change", (F.col("_first") + 1).cast("int").alias("rank"))


# ---------------------------------------------------------------------------------------
# Trend fits
# ---------------------------------------------------------------------------------------

def decade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, x = decade, y = decade mean): one equally weighted point per decade."""
    d = decade_mean(spark, data_dir)
    return d.select("station", F.col("decade").cast("double").alias("x"), F.col("mean_f").alias("y"))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line fit of decade mean against decade, per station with two or more decades."""
    return trend.linear_fit(decade_points(spark, data_dir), ["station"])


def quadratic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic fit (in the centred decade) per station with three or more decades."""
    return trend.quadratic_fit(decade_points(spark, data_dir), ["station"])


def _both_fits(points: DataFrame) -> DataFrame:
    lin = trend.linear_fit(points, ["station"], min_points=3)
    quad = trend.quadratic_fit(points, ["station"]).drop("points")
    return lin.join(quad, "station")


def trend_forecast_of(points: DataFrame, fits: DataFrame) -> DataFrame:
    last = points.groupBy("station").agg(F.max("x").cast("int").alias("_last"))
    start = F.col("_last") + 10
    future = fits.join(last, "station").where(start < FORECAST_END).select(
        "*", F.explode(F.sequence(start, F.lit(FORECAST_END - 10), F.lit(10))).alias("decade")
    )
    x = F.col("decade").cast("double")
    return future.select(
        "station", "decade",
        trend.predict_linear(x).alias("linear"), trend.predict_quadratic(x).alias("quadratic"),
    )


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and quadratic forecasts from the decade after the last one up to 2090."""
    points = decade_points(spark, data_dir)
    return trend_forecast_of(points, _both_fits(points))


def trend_r2_of(points: DataFrame, fits: DataFrame) -> DataFrame:
    r_lin = trend.r_squared(points, fits, ["station"], trend.predict_linear, name="r2_linear")
    r_quad = trend.r_squared(points, fits, ["station"], trend.predict_quadratic, name="r2_quadratic")
    both = fits.select("station", "points").join(r_lin, "station").join(r_quad, "station")
    # The quadratic family holds every line, so its best fit is never worse but for rounding.
    return both.withColumn("r2_quadratic", F.greatest("r2_quadratic", "r2_linear"))


def trend_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R² of the linear and quadratic decade trends, per station (3+ decades)."""
    points = decade_points(spark, data_dir)
    return trend_r2_of(points, _both_fits(points))


def trend_backtest(spark: SparkSession, data_dir: str, side_output: str | None = None, min_earlier: int = 4) -> DataFrame:
    """Whether a line or a parabola forecasts unseen decades better, per station.

    Every decade with at least ``min_earlier`` earlier ones is forecast from those alone. With
    ``side_output`` each single forecast is written there with its decade and error.
    """
    points = materialize(decade_points(spark, data_dir), "decades")
    target = points.select("station", F.col("x").alias("decade"), F.col("y").alias("truth"))
    by = ["station", "decade"]
    earlier = target.join(points, "station").where(F.col("x") < F.col("decade")).select(*by, "x", "y")
    fits = trend.linear_fit(earlier, by, min_points=min_earlier).join(trend.quadratic_fit(earlier, by, min_points=min_earlier).drop("points"), by)
    x = F.col("decade")
    forecasts = fits.join(target, by).select(
        "station", x.cast("int").alias("decade"), "truth",
        trend.predict_linear(x).alias("linear"), trend.predict_quadratic(x).alias("quadratic"),
    ).withColumns({"error_linear": F.col("linear") - F.col("truth"), "error_quadratic": F.col("quadratic") - F.col("truth")})
    if side_output is not None:
        write_table(forecasts, side_output)

    def rmse(error: str):
        return F.sqrt(F.avg(F.col(error) * F.col(error)))

    scores = forecasts.groupBy("station").agg(
        F.count(F.lit(1)).cast("int").alias("forecasts"), rmse("error_linear").alias("rmse_linear"), rmse("error_quadratic").alias("rmse_quadratic")
    )
    better = F.when(F.col("rmse_quadratic") < F.col("rmse_linear"), F.lit("quadratic")).otherwise(F.lit("linear"))
    return scores.withColumn("better", better)


def temperature_trend_study(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """The whole study per station with three or more decades: first year above 55 °F,
    warming, fit quality and 2090 forecasts. With ``side_outputs`` the decade table and the
    forecast table are written there too."""
    r = readings(spark, data_dir)
    yearly = _means(r, ["station", "year"])
    first = first_year_above_of(yearly).select("station", F.col("year").alias("first_year"))
    decades = decade_means_of(r)
    changes = change_summary_of(decade_changes_of(decades)).select("station", F.col("total").alias("total_change"), "mean_change")
    points = decades.select("station", F.col("decade").cast("double").alias("x"), F.col("mean_f").alias("y"))
    fits = _both_fits(points)
    r2 = trend_r2_of(points, fits).drop("points")
    at = F.lit(2090.0)
    study = (
        fits.select("station", trend.predict_linear(at).alias("linear_2090"), trend.predict_quadratic(at).alias("quadratic_2090"))
        .join(first, "station", "left").join(changes, "station").join(r2, "station")
    )
    if side_outputs is not None:
        write_table(decades, f"{side_outputs}/decades")
        write_table(trend_forecast_of(points, fits), f"{side_outputs}/forecast")
    return study.select(
        "station", "first_year", "total_change", "mean_change", "r2_linear", "r2_quadratic", "linear_2090", "quadratic_2090"
    )


def weather_monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-month's mean minus that calendar month's mean over all years.

    Removes the seasonal cycle so warming shows month by month. One pass aggregates
    (station, year, month) sums and counts; the climatology is re-aggregated from those
    (a mean over readings, not over monthly means) and joined back.
    """
    months = readings(spark, data_dir).groupBy("station", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp_f").alias("_sum")
    )
    climate = months.groupBy("station", "month").agg((F.sum("_sum") / F.sum("n")).alias("climate_f"))
    out = months.join(climate, ["station", "month"]).withColumn("mean_f", F.col("_sum") / F.col("n"))
    return out.select(
        "station", "year", "month", "n", "mean_f", "climate_f", (F.col("mean_f") - F.col("climate_f")).alias("anomaly")
    )


def weather_approx_decade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile per station and decade from one-pass sketches."""
    r = readings(spark, data_dir)
    return approx_quantiles(r, "temp_f", {"median": 0.5, "p90": 0.9}, by=["station", "decade"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_SQL_READINGS = """
WITH r AS (
  SELECT station, ts, (Ktemp - 273.15) * 9 / 5 + 32 AS f,
         CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(year(ts) // 10 * 10 AS INTEGER) AS decade
  FROM (SELECT station, Ktemp, strptime(replace(time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
        FROM weather_readings WHERE time IS NOT NULL) t
  WHERE Ktemp IS NOT NULL AND NOT isnan(Ktemp)
)
"""

YEARLY_MEAN_SQL = _SQL_READINGS + "SELECT station, year, count(*) AS n, avg(f) AS mean_f FROM r GROUP BY 1, 2"

MONTHLY_MEAN_SQL = _SQL_READINGS + """
SELECT station, month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       count(*) AS n, avg(f) AS mean_f FROM r GROUP BY 1, 2
"""

DECADE_MONTH_MEAN_SQL = _SQL_READINGS + "SELECT station, decade, month, count(*) AS n, avg(f) AS mean_f FROM r GROUP BY 1, 2, 3"

DECADE_MEAN_SQL = _SQL_READINGS + """
SELECT station, decade, count(*) AS n, CAST(count(DISTINCT year) AS INTEGER) AS years, avg(f) AS mean_f FROM r GROUP BY 1, 2
"""

FIRST_YEAR_ABOVE_SQL = _SQL_READINGS + """
, y AS (SELECT station, year, avg(f) AS mean_f FROM r GROUP BY 1, 2)
SELECT s.station, f.year, f.mean_f
FROM (SELECT DISTINCT station FROM y) s
LEFT JOIN (SELECT station, min(year) AS year FROM y WHERE mean_f > 55 GROUP BY 1) m USING (station)
LEFT JOIN y f ON f.station = s.station AND f.year = m.year
"""

DECADE_CHANGE_SQL = _SQL_READINGS + """
, d AS (SELECT station, decade, avg(f) AS mean_f FROM r GROUP BY 1, 2)
SELECT station, decade, mean_f, mean_f - lag(mean_f) OVER (PARTITION BY station ORDER BY decade) AS change,
       (mean_f - lag(mean_f) OVER (PARTITION BY station ORDER BY decade)) / 10 AS rate
FROM d
"""

LINEAR_TREND_SQL = _SQL_READINGS + """
, d AS (SELECT station, decade, avg(f) AS mean_f FROM r GROUP BY 1, 2)
SELECT station, CAST(count(*) AS INTEGER) AS points, regr_intercept(mean_f, decade) AS intercept,
       regr_slope(mean_f, decade) AS slope
FROM d GROUP BY 1 HAVING count(*) >= 2
"""

WEATHER_INGEST_SQL = """
SELECT station, ts, ktemp, (ktemp - 273.15) * 9 / 5 + 32 AS temp_f,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) // 10 * 10 AS INTEGER) AS decade
FROM (SELECT station, CAST(strptime(replace(time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
             CASE WHEN lower(CAST(Ktemp AS VARCHAR)) = 'nan' THEN NULL ELSE Ktemp END AS ktemp
      FROM weather_readings)
"""

MONTHLY_MEAN_FOR_YEAR_SQL = _SQL_READINGS + """
SELECT station, month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       count(*) AS n, avg(f) AS mean_f
FROM r WHERE year = (SELECT min(year) FROM r) GROUP BY 1, 2
"""

CHANGE_SUMMARY_SQL = _SQL_READINGS + """
, d AS (SELECT station, decade, avg(f) AS mean_f FROM r GROUP BY 1, 2),
c AS (SELECT *, mean_f - lag(mean_f) OVER (PARTITION BY station ORDER BY decade) AS change FROM d)
SELECT station, arg_max(mean_f, decade) - arg_min(mean_f, decade) AS total,
       avg(change) AS mean_change, max(change) AS max_change, min(change) AS min_change
FROM c GROUP BY 1
"""

MONTHLY_ANOMALY_SQL = _SQL_READINGS + """
, m AS (SELECT station, year, month, count(*) AS n, avg(f) AS mean_f FROM r GROUP BY 1, 2, 3),
c AS (SELECT station, month, avg(f) AS climate_f FROM r GROUP BY 1, 2)
SELECT station, year, month, n, mean_f, climate_f, mean_f - climate_f AS anomaly FROM m JOIN c USING (station, month)
"""
