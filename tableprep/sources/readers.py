"""Reading raw tables.

``read_table`` dispatches on a small allow-list of formats and always applies a declared
schema, so no job pays for (or depends on) schema inference. ``load`` reads one of the
named tables from a folder of Parquet files, which is how the jobs receive their input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.session import materialize
from tableprep.sources import schemas

ALLOWED_FORMATS = ("json", "csv", "parquet")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | None,
    allowed: tuple[str, ...] = ALLOWED_FORMATS,
) -> DataFrame:
    """Read ``path`` as JSON Lines, CSV with a header, or Parquet, with a declared schema.

    Any other format raises ``ValueError`` before Spark is touched.
    """
    if fmt not in allowed:
        raise ValueError(f"unsupported input format {fmt!r}; expected one of {', '.join(allowed)}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("multiLine", False).csv(path)
    df = reader.parquet(path)
    return df


def read_csv_copies(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The distinct rows of CSV files with a header, and how often each occurs as ``copies``.

    Equal lines are counted before they are parsed, so this is for files that repeat few
    lines very often. Values must not contain line breaks.
    """
    lines = spark.read.text(path).groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    cells = F.from_csv("value", F.lit(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)))
    return lines.where(F.col("value") != ",".join(schema.names)).select(cells.alias("cells"), "copies").select("cells.*", "copies")


class Loaded(NamedTuple):
    """``rows``: all readable records. ``rejects``: (record, column, value, line) for the others."""

    rows: DataFrame
    rejects: DataFrame


_LINE = "_line"
_BROKEN = "_broken"


def read_checked(spark: SparkSession, path: str, fmt: str, schema: T.StructType, record: str, fail: bool = False) -> Loaded:
    """Read JSON Lines or CSV with a header, and keep aside each record that can't be read.

    A record is rejected if its line is broken, or if a cell with text in it isn't a value of
    its column's type; an empty or absent cell is just missing. A reject names its first bad
    cell and the source line; a broken line has no ``column`` and ``value``. ``record`` is
    the column that identifies records; in a broken line it is looked for by its name. With
    ``fail``, any reject stops the load with ``ValueError``.

    The files are parsed once, with all columns, since Spark only notices a bad cell in a
    column that it parses. Lines that failed are looked at again as text.
    """
    if fmt not in ("json", "csv"):
        raise ValueError(f"unsupported input format {fmt!r}; expected json or csv")
    reader = spark.read.schema(T.StructType([*schema, T.StructField(_LINE, T.StringType())])).option("columnNameOfCorruptRecord", _LINE)
    parsed = materialize(reader.json(path) if fmt == "json" else reader.option("header", True).option("escape", '"').csv(path), "parsed")

    texts = T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, _BROKEN]])
    if fmt == "json":
        cells = F.from_json(_LINE, texts, {"columnNameOfCorruptRecord": _BROKEN})
    else:  # a cell beyond the last column breaks the line
        cells = F.from_csv(_LINE, F.lit(texts.simpleString()[7:-1].replace(":", " ")), {"escape": '"'})
    failed = parsed.where(F.col(_LINE).isNotNull()).select(_LINE, cells.alias("cells"))
    value = lambda field: F.col(f"cells.{field.name}").try_cast(field.dataType)
    bad = [F.when((F.trim(F.col(f"cells.{f.name}")) != "") & value(f).isNull(), F.struct(F.lit(f.name).alias("column"), F.col(f"cells.{f.name}").alias("value"))) for f in schema]
    judged = failed.withColumns({"broken": F.col(f"cells.{_BROKEN}").isNotNull(), "bad": F.coalesce(*bad)})
    good = ~F.col("broken") & F.col("bad").isNull()

    key = schema[record]
    named = F.regexp_extract(_LINE, rf'"{record}"\s*:\s*"?([^",}}]*)', 1).try_cast(key.dataType)
    sound = F.when(~F.col("broken"), F.col("bad"))
    rejects = judged.where(~good).select(
        F.coalesce(value(key), named).alias("record"), sound["column"].alias("column"), sound["value"].alias("value"), F.col(_LINE).alias("line")
    )
    if fail and (first := rejects.first()) is not None:
        raise ValueError(f"{rejects.count()} records of {path} can't be read, such as {first.line!r}")
    rows = parsed.where(F.col(_LINE).isNull()).drop(_LINE).unionByName(judged.where(good).select(*[value(f).alias(f.name) for f in schema]))
    return Loaded(rows, rejects)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(data_dir: str, name: str) -> str:
    """Path for streaming table ``name``: a one-name glob, which a file-stream source
    accepts whether the table is a single file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema when one is known."""
    schema = schemas.BY_TABLE.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))
