"""Univariate outliers (interquartile fences, sigma thresholds), box-plot summaries,
standardisation and label encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.describe import join_by
from tableprep.operators.ranking import approx_quantiles, exact_quantiles, with_positions


def iqr_fences(long: DataFrame, by: list[str], k: float = 1.5, value: str = "value", exact: bool = True) -> DataFrame:
    """(by..., n, q1, median, q3, lower, upper) with lower/upper = q1 - k·IQR, q3 + k·IQR.

    ``exact=False`` takes the quartiles from approximate sketches in one pass.
    """
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    q = exact_quantiles(long, value, probs, by=by) if exact else approx_quantiles(long, value, probs, by=by)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})


def iqr_outliers(long: DataFrame, by: list[str], k: float = 1.5, value: str = "value", exact: bool = True) -> DataFrame:
    """Rows of ``long`` whose value is strictly outside their group's fences, with the fences.

    The fence table has one row per group; Spark broadcasts it when it is small.
    """
    fences = iqr_fences(long, by, k, value, exact).select(*by, "lower", "upper")
    v = F.col(value)
    return join_by(long.where(v.isNotNull()), fences, by).where((v < F.col("lower")) | (v > F.col("upper")))


def box_summary(long: DataFrame, by: list[str], k: float = 1.5, value: str = "value") -> DataFrame:
    """Box-plot numbers per group: quartiles, fences, whiskers (the most extreme values
    inside the fences) and the count of fliers outside them."""
    fences = iqr_fences(long, by, k, value)
    v = F.col(value)
    inside = (v >= F.col("lower")) & (v <= F.col("upper"))
    stats = join_by(long.where(v.isNotNull()), fences.select(*by, "lower", "upper"), by).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("low_whisker"),
        F.max(F.when(inside, v)).alias("high_whisker"),
        F.count_if(~inside).alias("fliers"),
    )
    return join_by(fences, stats, by).select(
        *by, "n", "q1", "median", "q3",
        F.col("lower").alias("lower_fence"), F.col("upper").alias("upper_fence"),
        "low_whisker", "high_whisker", "fliers",
    )


def sigma_flags(long: DataFrame, by: list[str], k: float = 1.0, inclusive: bool = True, value: str = "value") -> DataFrame:
    """Adds ``threshold`` = mean + k·(sample sd) per group and ``flagged`` (>= or >)."""
    v = F.col(value)
    stats = long.where(v.isNotNull()).groupBy(*by).agg((F.avg(v) + k * F.stddev_samp(v)).alias("threshold"))
    out = join_by(long, stats, by, "left")
    flag = (v >= F.col("threshold")) if inclusive else (v > F.col("threshold"))
    return out.withColumn("flagged", F.coalesce(flag, F.lit(False)))


def standardize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add z-scores: for each ``out: source``, (x - mean) / population sd; a constant column gives 0.

    All means and deviations come from one aggregation, attached as a one-row broadcast.
    """
    aggs = []
    for out, src in columns.items():
        # Rounding can leave equal values a tiny deviation, so constancy is read off the range.
        spread = F.when(F.min(src) < F.max(src), F.stddev_pop(src)).when(F.min(src).isNotNull(), F.lit(0.0))
        aggs += [F.avg(src).alias(f"_m_{out}"), spread.alias(f"_s_{out}")]
    stats = df.agg(*aggs)
    joined = df.crossJoin(F.broadcast(stats))
    z = {
        out: F.when(F.col(f"_s_{out}") == 0, F.lit(0.0)).otherwise((F.col(src) - F.col(f"_m_{out}")) / F.col(f"_s_{out}"))
        for out, src in columns.items()
    }
    return joined.withColumns(z).drop(*[c for out in columns for c in (f"_m_{out}", f"_s_{out}")])


def label_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Distinct values of ``column`` numbered 0..k-1 in ascending code-point order.

    Returns (column, code, n). Strings compare by UTF-8 bytes, which is code-point order.
    """
    levels = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    coded = with_positions(levels, [], [column], name=code, tie_breaker=column)
    return coded.select(column, F.col(code).cast("int").alias(code), "n")
