"""Filling missing values of one column from statistics of its observed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.numeric import round_half_even
from tableprep.operators.describe import join_by, smallest_mode
from tableprep.operators.ranking import exact_quantiles, with_positions


def fill_from(df: DataFrame, column: str, fills: DataFrame, by: list[str] | None = None, fill_col: str = "_fill") -> DataFrame:
    """Replace NULLs in ``column`` by ``fills[fill_col]`` of the row's group (observed values unchanged)."""
    by = list(by or [])
    out = join_by(df, fills.select(*by, fill_col), by, "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.col(fill_col))).drop(fill_col)


def mean_fill(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """(by..., _fill): the mean of the observed values, outliers included."""
    return df.groupBy(*(by or [])).agg(F.avg(column).alias("_fill"))


def median_fill(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """(by..., _fill): the exact median (mean of the two middle values for an even count)."""
    return exact_quantiles(df, column, {"_fill": 0.5}, by=by)


def rounded_mode_fill(df: DataFrame, column: str, digits: int = 1, by: list[str] | None = None) -> DataFrame:
    """(by..., _fill): the most frequent value after rounding half to even; the smallest wins ties."""
    by = list(by or [])
    rounded = df.select(*by, round_half_even(column, digits).alias("value"))
    return smallest_mode(rounded, by).withColumnRenamed("mode", "_fill")


def moments_when_filled(df: DataFrame, column: str, fills: DataFrame) -> DataFrame:
    """(fills..., n, mean, sd) of ``column`` with its missing values replaced by each ``_fill``.

    Worked out from the observed moments: m equal values move the mean by their share of the
    distance to it, and add to the squared deviations accordingly. So no filled copy is made,
    however many fills are tried. Without a fill, only observed values count.
    """
    seen = df.agg(
        F.count(column).alias("_n"), F.count_if(F.col(column).isNull()).alias("_m"), F.avg(column).alias("_mean"), F.coalesce(F.var_pop(column), F.lit(0.0)).alias("_var")
    )
    n, m = F.col("_n"), F.when(F.col("_fill").isNull(), 0).otherwise(F.col("_m"))
    away = F.coalesce(F.col("_fill") - F.col("_mean"), F.lit(0.0))
    total = n + m
    squares = F.col("_var") * n + F.when(m > 0, away * away * n * m / total).otherwise(0.0)
    return fills.crossJoin(F.broadcast(seen)).select(
        *[c for c in fills.columns if c != "_fill"],
        total.alias("n"),
        F.when(total > 0, F.col("_mean") + F.when(m > 0, away * m / total).otherwise(0.0)).alias("mean"),
        F.when(total > 1, F.sqrt(squares / (total - 1))).alias("sd"),
    )


def impute_mean(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Fill with the mean of the observed values, outliers included."""
    return fill_from(df, column, mean_fill(df, column, by), by)


def impute_median(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Fill with the exact median (mean of the two middle values for an even count)."""
    return fill_from(df, column, median_fill(df, column, by), by)


def impute_rounded_mode(df: DataFrame, column: str, digits: int = 1, by: list[str] | None = None) -> DataFrame:
    """Fill with the most frequent observed value after rounding half to even to ``digits``;
    the smallest wins ties, and observed values stay unrounded."""
    return fill_from(df, column, rounded_mode_fill(df, column, digits, by), by)


def donor_draw(seed: int, id_col: str):
    """First eight hex digits of md5('seed:id') as an unsigned integer: a reproducible draw
    that depends only on the seed and the row id, not on partitioning."""
    text = F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def impute_random_donor(
    df: DataFrame, column: str, id_col: str, seed: int = 0, k: float = 1.5,
) -> DataFrame:
    """Fill each missing value with a random observed value at or below Q3 + k·IQR (no lower fence).

    Donors are numbered 0..m-1 by ascending id (a distributed ranking, not a global window);
    the missing row with id i takes donor ``draw(seed, i) mod m``. Draws are with replacement.
    """
    observed = df.where(F.col(column).isNotNull())
    q = exact_quantiles(observed, column, {"q1": 0.25, "q3": 0.75})
    upper = q.select((F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_upper"))
    donors = observed.crossJoin(F.broadcast(upper)).where(F.col(column) <= F.col("_upper")).select(id_col, column)
    donors = with_positions(donors, [], [id_col], name="_donor", tie_breaker=id_col)
    m = donors.agg(F.count(F.lit(1)).alias("_m"))
    missing = df.where(F.col(column).isNull()).crossJoin(F.broadcast(m)).withColumn(
        "_donor", F.when(F.col("_m") > 0, F.pmod(donor_draw(seed, id_col), F.col("_m")))
    )
    filled = missing.join(
        donors.select("_donor", F.col(column).alias("_fill")), "_donor", "left"
    ).withColumn(column, F.col("_fill")).drop("_fill", "_donor", "_m")
    return observed.unionByName(filled.select(*df.columns))
