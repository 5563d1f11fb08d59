"""Least-squares trend fits per series, from sums computed by one aggregation.

Points are few per series (one per period), but series may be many, so every fit is a
``groupBy(series)`` aggregation of power sums followed by closed-form column arithmetic:
no per-series Python, no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# x is centred on its mean and divided by this scale before the quadratic power sums, which
# keeps the 3 × 3 normal equations well conditioned for calendar-sized x.
_SCALE = 10.0


def linear_fit(points: DataFrame, by: list[str], x: str = "x", y: str = "y", min_points: int = 2) -> DataFrame:
    """Unweighted y = a + b·x per series: (by..., points, intercept, slope)."""
    agg = points.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
    )
    return agg.where(F.col("points") >= min_points)


def quadratic_fit(points: DataFrame, by: list[str], x: str = "x", y: str = "y", min_points: int = 3) -> DataFrame:
    """Unweighted y = c0 + c1·(x-m) + c2·(x-m)² per series, m = mean of the series' x.

    Returns (by..., points, centre, c0, c1, c2). Solved by Cramer's rule on the normal
    equations of the centred, scaled x.
    """
    centre = points.groupBy(*by).agg(F.avg(x).alias("centre"), F.count(F.lit(1)).cast("int").alias("points"))
    u = (F.col(x) - F.col("centre")) / _SCALE
    sums = points.join(centre, by).groupBy(*by, "points", "centre").agg(
        F.sum(u * u).alias("s2"), F.sum(u * u * u).alias("s3"), F.sum(u * u * u * u).alias("s4"),
        F.sum(u).alias("s1"), F.sum(F.col(y)).alias("t0"), F.sum(u * F.col(y)).alias("t1"),
        F.sum(u * u * F.col(y)).alias("t2"),
    ).where(F.col("points") >= min_points)
    n = F.col("points").cast("double")
    s1, s2, s3, s4 = F.col("s1"), F.col("s2"), F.col("s3"), F.col("s4")
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")

    def det3(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    d = det3(n, s1, s2, s1, s2, s3, s2, s3, s4)
    d0 = det3(t0, s1, s2, t1, s2, s3, t2, s3, s4)
    d1 = det3(n, t0, s2, s1, t1, s3, s2, t2, s4)
    d2 = det3(n, s1, t0, s1, s2, t1, s2, s3, t2)
    return sums.select(
        *by, "points", "centre",
        (d0 / d).alias("c0"), (d1 / d / _SCALE).alias("c1"), (d2 / d / (_SCALE * _SCALE)).alias("c2"),
    )


def predict_linear(x):
    return F.col("intercept") + F.col("slope") * x


def predict_quadratic(x):
    u = x - F.col("centre")
    return F.col("c0") + F.col("c1") * u + F.col("c2") * u * u


def r_squared(points: DataFrame, fits: DataFrame, by: list[str], prediction, x: str = "x", y: str = "y", name: str = "r2") -> DataFrame:
    """1 - SSE/SST over each series' points; NULL when every y is equal."""
    joined = points.join(fits, by)
    resid = F.col(y) - prediction(F.col(x))
    agg = joined.groupBy(*by).agg(
        F.sum(resid * resid).alias("_sse"),
        (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(*by, F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias(name))
