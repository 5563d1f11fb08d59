"""Distribution profiles: moments, skewness, histograms, kernel densities, modes, crosstabs.

All functions take a *long* table (one value per row, plus grouping columns) so a single
pass profiles many columns or many groups at once. Every aggregate is either decomposable
(partial aggregation absorbs skewed groups map-side) or delegated to the distributed exact
quantile operator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.ranking import exact_quantiles


def melt(df: DataFrame, keep: list[str], values: dict[str, Column | str], name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long: one output row per input row and entry of ``values``."""
    cells = F.array(*[
        F.struct(F.lit(k).alias(name), (F.col(v) if isinstance(v, str) else v).cast("double").alias(value))
        for k, v in values.items()
    ])
    return df.select(*keep, F.explode(cells).alias("_cell")).select(*keep, f"_cell.{name}", f"_cell.{value}")


def join_by(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join on ``by``; with no keys, attach a one-row (or tiny) right side to every left row.

    An outer join keeps left rows also if that right side is empty.
    """
    if by:
        return left.join(right, by, how)
    return left.join(F.broadcast(right), F.lit(True), how)


def moments(long: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """n, mean, sample sd, min, max and bias-adjusted skewness G1 per group (NULLs skipped).

    G1 = g1·sqrt(n(n-1))/(n-2), with g1 from population moments; NULL when n < 3 and 0 when
    every value is equal. Spark's ``skewness`` is g1 (and NULL for constant input).
    """
    v = F.col(value)
    agg = long.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("_g1"),
    )
    n = F.col("n").cast("double")
    g1 = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("_g1"))
    skew = F.when(F.col("n") < 3, F.lit(None).cast("double")).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    sd = F.when(F.col("n") < 2, F.lit(None).cast("double")).otherwise(F.col("sd"))
    return agg.withColumn("skewness", skew).withColumn("sd", sd).drop("_g1")


def profile(long: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Moments plus exact quartiles per group."""
    q = exact_quantiles(long, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by).drop("n")
    return join_by(moments(long, by, value), q, by, "left")


def histogram(long: DataFrame, by: list[str], bins: int = 20, value: str = "value") -> DataFrame:
    """Equal-width bins over each group's own range, the last bin closed; empty bins kept.

    A constant group uses the range value ± 0.5. Bin b (1-based) holds [lo+(b-1)w, lo+bw).
    Returns (by..., bin, lower, upper, count).
    """
    v = F.col(value)
    obs = long.where(v.isNotNull())
    rng = obs.groupBy(*by).agg(F.min(v).alias("_lo0"), F.max(v).alias("_hi0"))
    rng = rng.select(
        *by,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(b: Column) -> Column:
        return F.col("_lo") + (b - 1) * F.col("_w")

    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins)).cast("int")
    # Correct the floating-point guess against the exact bin edges.
    b = (
        F.when((guess > 1) & (v < edge(guess)), guess - 1)
        .when((guess < bins) & (v >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counted = join_by(obs, rng, by).select(*by, b.alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(*by, "bin", edge(F.col("bin")).alias("lower"), (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"))
    out = grid.join(counted, [*by, "bin"], "left")
    return out.select(*by, "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


#: The width of a box of values, in bandwidths. Values over REACH bandwidths away weigh less than
#: the smallest number that a double can hold.
BOX, REACH = 1 / 32, 38.7
#: Terms of the exponential series. Its argument is at most REACH * BOX / 2, so what is left out
#: is below 1e-10 of the sum.
TERMS = 12


def kernel_density(long: DataFrame, by: list[str], points: int = 200, value: str = "value") -> DataFrame:
    """Gaussian kernel density on a grid per group (Scott's factor, as seaborn draws it).

    h = s·n^(-1/5) with s the sample sd; ``points`` grid points evenly from min-3h to max+3h;
    density_k = Σ exp(-((g_k-x)/h)²/2) / (n·h·√(2π)). Groups with n < 2 or one value give no rows.

    The sum isn't taken value by value. With u and d the distances of a grid point and of a
    value from the middle of the value's box, in bandwidths, a kernel is
    exp(-u²/2)·exp(-d²/2)·exp(u·d), and the last factor is a power series. So a box needs only
    the sums of exp(-d²/2)·dʲ, whatever the number of its values, and the result differs
    from the direct sum by less than 1e-9 of it. Returns (by..., k, x, density).
    """
    v = F.col(value)
    obs = long.where(v.isNotNull())
    stats = obs.groupBy(*by).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"), F.max(v).alias("_max")
    ).where(F.col("_min") < F.col("_max"))  # rounding can leave equal values a tiny deviation
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    stats = stats.withColumns({
        "_g0": F.col("_min") - 3 * F.col("_h"),
        "_step": (F.col("_max") - F.col("_min") + 6 * F.col("_h")) / (points - 1),
    })
    width = BOX * F.col("_h")
    place = (v - F.col("_min")) / width
    boxed = join_by(obs, stats.select(*by, "_min", "_h"), by).select(*by, F.floor(place).alias("_box"), ((place - F.floor(place) - 0.5) * BOX).alias("_d"))
    boxed = boxed.withColumn("_e", F.exp(-0.5 * F.col("_d") * F.col("_d")))
    boxes = boxed.groupBy(*by, "_box").agg(*[F.sum(F.col("_e") * F.pow("_d", F.lit(j))).alias(f"_m{j}") for j in range(TERMS)])

    middle = (F.col("_min") + (F.col("_box") + 0.5) * width - F.col("_g0")) / F.col("_step")
    reach = REACH * F.col("_h") / F.col("_step")
    near = join_by(boxes, stats, by).withColumns({
        "_from": F.greatest(F.ceil(middle - reach), F.lit(0)), "_to": F.least(F.floor(middle + reach), F.lit(points - 1)),
    }).where("_from <= _to")
    pairs = near.select(*by, *[f"_m{j}" for j in range(TERMS)], F.explode(F.sequence("_from", "_to")).alias("k"), middle.alias("_middle"), (F.col("_step") / F.col("_h")).alias("_scale"))
    pairs = pairs.withColumn("_u", (F.col("k") - F.col("_middle")) * F.col("_scale"))
    series = F.lit(0.0)
    for j in reversed(range(TERMS)):
        series = series * F.col("_u") + F.col(f"_m{j}") * (1 / math.factorial(j))
    sums = pairs.groupBy(*by, "k").agg(F.sum(F.exp(-0.5 * F.col("_u") * F.col("_u")) * series).alias("_sum"))
    grid = stats.select(*by, "_n", "_h", "_g0", "_step", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(points - 1).cast("long"))).alias("k"))
    density = F.coalesce("_sum", F.lit(0.0)) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    return grid.join(sums, [*by, "k"], "left").select(
        *by, F.col("k").cast("int").alias("k"), (F.col("_g0") + F.col("k") * F.col("_step")).alias("x"), density.alias("density")
    )


def smallest_mode(long: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Most frequent value per group; the smallest wins ties. Returns (by..., mode, mode_count).

    Counting is a normal aggregation; picking the winner is a max over (count, -value)
    structs, which Spark also aggregates partially.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*by).agg(F.max(F.struct(F.col("_c"), (-F.col(value)).alias("_neg"))).alias("_b"))
    return best.select(*by, (-F.col("_b._neg")).alias("mode"), F.col("_b._c").alias("mode_count"))


def crosstab(df: DataFrame, row: str, col: str, by: list[str] | None = None) -> DataFrame:
    """Counts for each pair of observed levels, zero cells included. Returns (by..., row, col, n)."""
    by = list(by or [])
    counts = df.groupBy(*by, row, col).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(*by, row).distinct()
    cols = counts.select(*by, col).distinct()
    grid = rows.join(cols, by) if by else rows.crossJoin(cols)
    return grid.join(counts, [*by, row, col], "left").select(*by, row, col, F.coalesce("n", F.lit(0)).alias("n"))
