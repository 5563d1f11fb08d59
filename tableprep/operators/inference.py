"""Hypothesis tests reduced to a few sums on Spark, finished with column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.distributions import chi_square_upper_p, t_two_sided_p


def pooled_t_test(stats: DataFrame) -> DataFrame:
    """Two-sided pooled-variance Student t test from each row's two samples' moments.

    ``stats`` has n1, mean1, sd1, n2, mean2, sd2 (sample sd); adds ``t``, ``dof`` = n1+n2-2
    and ``p``. t and p are NULL when either side has fewer than 2 values.
    """
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    sp2 = ((n1 - 1) * F.col("sd1") * F.col("sd1") + (n2 - 1) * F.col("sd2") * F.col("sd2")) / (n1 + n2 - 2)
    t = (F.col("mean1") - F.col("mean2")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2))
    t = F.when((F.col("n1") >= 2) & (F.col("n2") >= 2), t)
    dof = (F.col("n1") + F.col("n2") - 2).cast("long")
    return stats.withColumn("t", t).withColumn("dof", dof).withColumn("p", t_two_sided_p(F.col("t"), F.col("dof")))


def pooled_t_test_vs_moments(
    stats: DataFrame, ref_mean: float, ref_sd: float, ref_n: int,
    n: str = "n", mean: str = "mean", sd: str = "sd",
) -> DataFrame:
    """Two-sided pooled-variance Student t test of each row's sample against a published
    sample given by its moments. Adds ``t``, ``dof`` and ``p``; t and p are NULL for n < 2."""
    n_c = F.col(n).cast("double")
    dof = F.col(n) + (ref_n - 2)
    sp2 = ((n_c - 1) * F.col(sd) * F.col(sd) + (ref_n - 1) * ref_sd * ref_sd) / (n_c + (ref_n - 2))
    t = (F.col(mean) - ref_mean) / F.sqrt(sp2 * (1.0 / n_c + 1.0 / ref_n))
    t = F.when(F.col(n) >= 2, t)
    return stats.withColumn("t", t).withColumn("dof", dof.cast("long")).withColumn("p", t_two_sided_p(F.col("t"), F.col("dof")))


def chi_square_independence(table: DataFrame, row: str, col: str, n: str = "n", by: list[str] | None = None) -> DataFrame:
    """Chi-square test of independence on a long contingency table (zero cells included).

    Expected counts come from the margins; with one degree of freedom Yates' correction
    shrinks each |o - e| by up to 0.5. No degrees of freedom gives statistic 0 and p 1.
    Returns (by..., statistic, dof, p, n).
    """
    by = list(by or [])
    total = table.groupBy(*by).agg(F.sum(n).alias("_total"))
    rows = table.groupBy(*by, row).agg(F.sum(n).alias("_row"))
    cols = table.groupBy(*by, col).agg(F.sum(n).alias("_col"))
    levels = table.groupBy(*by).agg(
        F.countDistinct(row).alias("_r"), F.countDistinct(col).alias("_c")
    ).withColumn("dof", ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int"))

    def on(a, b, keys):
        return a.join(b, keys) if keys else a.crossJoin(b)

    cells = on(on(on(table, rows, [*by, row]), cols, [*by, col]), total, by) if by else (
        table.join(rows, [row]).join(cols, [col]).crossJoin(total)
    )
    cells = on(cells, levels.select(*by, "dof"), by)
    e = F.col("_row") * F.col("_col") / F.col("_total")
    corr = F.when(F.col("dof") == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    dev = F.greatest(F.abs(F.col(n) - e) - corr, F.lit(0.0))
    stat = cells.groupBy(*by).agg(F.sum(F.when(e > 0, dev * dev / e).otherwise(0.0)).alias("_stat"), F.first("dof").alias("dof"), F.first("_total").alias("n"))
    stat = stat.withColumn("statistic", F.when(F.col("dof") <= 0, F.lit(0.0)).otherwise(F.col("_stat")))
    return stat.select(*by, "statistic", "dof", chi_square_upper_p(F.col("statistic"), F.col("dof")).alias("p"), F.col("n").cast("long").alias("n"))
