"""Declared schemas of the raw inputs.

Reading with a declared schema avoids a full pass for type inference and pins the types a
job relies on, whatever the file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRFSS = T.StructType([
    T.StructField("SEQNO", T.LongType()),
    T.StructField("_STATE", T.IntegerType()),
    T.StructField("IDATE", T.StringType()),
    T.StructField("_AGEG5YR", T.DoubleType()),
    T.StructField("SEX", T.DoubleType()),
    T.StructField("_IMPRACE", T.DoubleType()),
    T.StructField("_LLCPWT", T.DoubleType()),
])

NHIS = T.StructType([
    T.StructField("PERSON_ID", T.LongType()),
    T.StructField("HHX", T.StringType()),
    T.StructField("AGE_P", T.IntegerType()),
    T.StructField("SEX", T.IntegerType()),
    T.StructField("MRACBPI2", T.IntegerType()),
    T.StructField("HISPAN_I", T.IntegerType()),
    T.StructField("DIBEV1", T.IntegerType()),
])

PARTICIPANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("actual_average_screen_time", T.DoubleType()),
    T.StructField("perceived_average_screen_time", T.DoubleType()),
    T.StructField("phone_system", T.StringType()),
])

SENSOR_MINUTES = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("battery_level", T.DoubleType()),
    T.StructField("battery_state", T.StringType()),
    T.StructField("raw_latitude", T.DoubleType()),
    T.StructField("raw_longitude", T.DoubleType()),
    T.StructField("location_accuracy", T.DoubleType()),
])

PROG_BOOKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("Book_title", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Rating", T.DoubleType()),
    T.StructField("Reviews", T.StringType()),
    T.StructField("Number_Of_Pages", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Price", T.StringType()),
])

# The scraped file spells some page counts as decimals ('250.0'), so they are read as text.
PROG_BOOKS_FILE = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "Number_Of_Pages" else f.dataType) for f in PROG_BOOKS
])

WEATHER_READINGS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("Ktemp", T.DoubleType()),
])

BY_TABLE = {
    "brfss_survey": BRFSS,
    "nhis_survey": NHIS,
    "participants": PARTICIPANTS,
    "sensor_minutes": SENSOR_MINUTES,
    "prog_books": PROG_BOOKS,
    "weather_readings": WEATHER_READINGS,
}
