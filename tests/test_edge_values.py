"""Constant and missing columns, exact rounding, time zones, and files with odd spellings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tableprep.functions.calendar import parse_time_strict, start_of_hour
from tableprep.functions.numeric import percent_half_up
from tableprep.operators.describe import kernel_density
from tableprep.operators.impute import impute_median
from tableprep.operators.outliers import standardize
from tableprep.plans import books, screen_time, weather


def test_constant_column_has_no_spread(spark):
    same = spark.range(1001).select(F.lit(3.7).alias("value")).repartition(7)
    assert standardize(same, {"z": "value"}).where("z != 0").count() == 0
    assert kernel_density(same, []).count() == 0


def test_nothing_observed_leaves_all_missing(spark):
    none = spark.createDataFrame([(1, None), (2, None), (3, None)], "id long, value double")
    assert [tuple(r) for r in impute_median(none, "value").orderBy("id").collect()] == [(1, None), (2, None), (3, None)]


def test_percent_is_exact_beside_a_tie(spark):
    rows = [(500, 10_000_001), (500, 10_000_000), (499, 10_000_000), (7, 7), (2 * 10**12, 3 * 10**12), (1, 0)]
    got = spark.createDataFrame(rows, "a long, b long").select(percent_half_up("a", "b")).collect()
    assert [r[0] for r in got] == [0.0, 0.01, 0.0, 100.0, 66.67, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_have_no_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = spark.createDataFrame([("2021-03-14 02:30:15",), ("2021-03-14T02:30:15",)], "time string")
        ts = parse_time_strict("time")
        got = texts.select(ts.cast("string"), start_of_hour(ts).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {tuple(r) for r in got} == {("2021-03-14 02:30:15", "2021-03-14 02:00:00")}


def test_unreadable_time_fails_every_weather_job(spark, tmp_path):
    rows = [("s", "1950-01-01 00:00:00", 280.0), ("s", None, 280.0), ("s", "yesterday", 280.0)]
    table = spark.createDataFrame(rows, "station string, time string, Ktemp double")
    table.write.parquet(str(tmp_path / "bad" / "weather_readings.parquet"))
    with pytest.raises(PySparkException):
        weather.yearly_mean(spark, str(tmp_path / "bad")).collect()
    table.limit(2).write.parquet(str(tmp_path / "good" / "weather_readings.parquet"))
    assert [r["n"] for r in weather.yearly_mean(spark, str(tmp_path / "good")).collect()] == [1]


def test_decimal_page_count_is_kept(spark, tmp_path):
    (tmp_path / "books.csv").write_text(
        "id,Book_title,Description,Rating,Reviews,Number_Of_Pages,Type,Price\n1,A,,4.1,\"1,234\",250.0,ebook,9.5\n2,B,,4.0,7,300,ebook,8\n"
    )
    got = {r["id"]: r["Number_Of_Pages"] for r in books.read_books_file(spark, str(tmp_path / "books.csv")).collect()}
    assert got == {1: 250.0, 2: 300.0}


def test_imputed_cells_are_the_missing_ones(spark, sf0001):
    changed = screen_time.screen_time_imputed_cells(spark, sf0001)
    base = screen_time.participants(spark, sf0001)
    assert changed.where("left is not null or right is null or column != 'actual'").count() == 0
    assert changed.count() == base.where(F.col("actual_average_screen_time").isNull()).count()


def test_mechanism_does_not_claim_more_than_the_test(spark, sf0001):
    row = screen_time.missingness_mechanism(spark, sf0001).first()
    depends = row["mechanism"] == "missing at random given observed use"
    assert depends == (row["p"] is not None and row["p"] < row["alpha"]) and not row["mnar_excluded"]
