"""Remove runs of lines that occurred earlier, with DataFrame functions only.

Winnowing picks which lines speak for a document: of every ``window`` consecutive lines, the
one with the smallest hash. Two equal runs of that many lines pick the same line, so joining
the picked lines finds every repeated run. Around a pick that repeats, the runs that
contain it are compared in full, which extends the match both ways. Runs of fewer lines are
picked and compared in the same way if they hold many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.tables import free_name, numbered
from tableprep.session import materialize

#: ASCII white space; a line of nothing else is blank.
HAS_WORD = r"[^\x20\x09-\x0D]"


def _repeats(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs twice or more. Counted before the join, so a hot key costs one row a task."""
    often = df.groupBy(key).count().where("count > 1").select(key)
    return df.join(often, key)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3, long_words: int = 50) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text_col``.

    Lines end at ``\\n``. A line goes if it lies in ``window`` consecutive lines that all
    occur, in that order, at an earlier place: in a document with a smaller id, or further up
    in the same one. Fewer lines are enough if they hold ``long_words`` words together, such as
    a paragraph on one line. So the first copy of a run stays whole. Runs may overlap, and are
    judged on the input. Blank lines are looked through and stay.

    Every row stays a row, if need be with an empty text, and a null text stays null. Null
    ids count as the largest. Rows with one id are told apart by their order in the table.
    All other columns are unchanged.
    """
    row, gone = free_name(docs, "row_id"), free_name(docs, "gone_lines")
    rows = numbered(docs, row)
    text = F.col(text_col)

    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    measured = F.transform(worded, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(f"{HAS_WORD}+")).alias("words")))
    hashed = materialize(
        rows.select(F.col(row).alias("row"), F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")).alias("id"), measured.alias("measured"))
        .select("row", "id", F.col("measured.hash").alias("lines"), F.col("measured.words").alias("words")),
        "lines",
    )
    widths = range(1, window + 1)

    def counting(starts: Column, width: int) -> Column:
        """Those of ``starts`` whose ``width`` lines are enough to be a run; none in a shorter text."""
        if width < window:
            starts = F.filter(starts, lambda start: sum(F.get("words", start + k) for k in range(width)) >= long_words)
        return F.when(F.size("lines") >= width, starts).otherwise(F.array().cast("array<int>"))

    def picks_of(width: int) -> Column:
        def pick(start: Column) -> Column:
            places = F.transform(F.sequence(start, start + width - 1), lambda k: F.struct(F.get("lines", k).alias("line"), k.alias("at")))
            return F.array_min(places)["at"]

        return F.transform(counting(F.sequence(F.lit(0), F.size("lines") - width), width), pick)

    # Distinct numbers are found by hashing, distinct structs by comparing each with all others.
    ats = F.array_distinct(F.flatten(F.array(*map(picks_of, widths))))
    picks = hashed.select("row", F.explode(F.transform(ats, lambda at: F.struct(F.get("lines", at).alias("line"), at.alias("at")))).alias("pick")).select("row", "pick.*")
    matched = _repeats(picks, "line").groupBy("row").agg(F.collect_set("at").alias("ats"))

    def runs_of(width: int) -> Column:
        around = F.flatten(F.transform("ats", lambda at: F.sequence(F.greatest(at - width + 1, F.lit(0)), F.least(at, F.size("lines") - width))))
        run = lambda start: F.struct(F.xxhash64(F.slice("lines", start + 1, F.lit(width))).alias("run"), start.alias("start"), F.lit(width).alias("width"))
        return F.transform(counting(F.array_distinct(around), width), run)

    run = F.explode(F.flatten(F.array(*map(runs_of, widths)))).alias("run")
    runs = hashed.join(matched, "row").select("row", "id", run).select("run.run", "run.width", F.struct("id", "row", "run.start").alias("place"))
    first = runs.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(first, "run").where(F.col("place") > F.col("first"))
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("place.start", F.col("place.start") + F.col("width") - 1))))
    cut = later.groupBy(F.col("place.row").alias(row)).agg(covered.alias(gone))

    def without(lines: Column) -> Column:
        """``lines`` but for those gone, which are numbered among the lines with a word."""
        at = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda k: F.get(lines, k).rlike(HAS_WORD))
        cut_at = F.transform(F.array(at), lambda at: F.transform(gone, lambda n: F.get(at, n)))[0]
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut_at)
        return F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")

    # A one-element array gives the split text a name, so that it is split once.
    cleaned = F.when(F.col(gone).isNull(), text).otherwise(F.transform(F.array(F.split(text, "\n")), without)[0])
    return rows.join(cut, row, "left").withColumn(text_col, cleaned).select(docs.columns)
