"""Writing results: tables, CSV exports and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table; a rerun replaces the folder as a whole."""
    df.write.mode("overwrite").parquet(path)


def write_by_entity(df: DataFrame, path: str, entity: str, order: str, rows_per_file: int = 10_000_000) -> None:
    """Write ``df`` as a Parquet table in which the rows of each entity lie together, in order.

    Each file holds one range of entities: small ones share a file, and one with over
    ``rows_per_file`` rows spans several. So the number of files follows the amount of data,
    not the number of entities. Files say which range they hold, so a read that filters on
    ``entity`` skips all others. A rerun replaces the folder as a whole.
    """
    keys = [entity, order]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, single_file: bool = False) -> None:
    """Export to a CSV folder with a header, replacing earlier output.

    ``single_file`` is meant for small results only: it funnels every row through one task.
    """
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def write_csv_copies(df: DataFrame, path: str, columns: list[str], copies: str) -> None:
    """Export numbers to a folder of gzip CSV files with a header, each row ``copies`` times (1 or more).

    The equal lines of a row are made as one text. That takes a fraction of the time of
    formatting each, and as they lie together, they also take up next to no room.
    """
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    lines = F.concat(line, F.repeat(F.concat(F.lit("\n"), line), F.col(copies).cast("int") - 1))
    # The lower 33 bits of this id count the rows of a task, and each task writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.when(first, F.lit(",".join(columns) + "\n")).otherwise("")
    df.select(F.concat(header, lines).alias("value")).write.mode("overwrite").option("compression", "gzip").option("maxRecordsPerFile", 0).text(path)


def write_lines(lines: DataFrame, path: str, order_by: list[str], text_col: str = "line") -> None:
    """Write an ordered, small table of text lines as one text file (one part file).

    Only for reports whose size is bounded by a code book, never for raw rows.
    """
    lines.orderBy(*order_by).select(F.col(text_col).alias("value")).coalesce(1).write.mode("overwrite").text(path)
