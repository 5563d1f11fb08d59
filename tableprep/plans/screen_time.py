"""Screen-time questionnaire: missing values, profiles, imputations and tests.

Each participant reports an average daily screen time measured by the phone (``actual``)
and one they estimate themselves (``perceived``). Missing answers are spelled -1, NaN or
NULL; every job treats all three as missing. Jobs that describe both columns work on a long
table ``(id, column, value)`` so one pass covers both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.distributions import t_two_sided_p
from tableprep.functions.missing import sentinel_to_null
from tableprep.operators import describe, impute, inference, outliers
from tableprep.operators.ranking import approx_quantiles
from tableprep.operators.reconcile import table_diff
from tableprep.sources import schemas
from tableprep.sources.readers import load, read_table
from tableprep.sources.writers import write_table

ACTUAL = "actual_average_screen_time"
PERCEIVED = "perceived_average_screen_time"
COLUMNS = {"actual": ACTUAL, "perceived": PERCEIVED}

# The published comparison sample: mean 3.85 h/day, sd 1.25, 60 people.
PUBLISHED_MEAN, PUBLISHED_SD, PUBLISHED_N = 3.85, 1.25, 60
IMPUTATION_METHODS = ["original", "mean", "median", "rounded_mode", "random_donor"]


def normalise(raw: DataFrame) -> DataFrame:
    """Every missing screen time (-1, NaN, NULL) spelled NULL; other values unchanged."""
    return raw.select(
        "id", sentinel_to_null(ACTUAL).alias(ACTUAL), sentinel_to_null(PERCEIVED).alias(PERCEIVED), "phone_system"
    )


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise(load(spark, data_dir, "participants"))


def participant_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed participant table with every missing screen time spelled NULL."""
    df = participants(spark, data_dir)
    if output is None:
        return df
    write_table(df, output)
    return spark.read.parquet(output)


def read_participants_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The questionnaire as delivered, with its declared schema, normalised."""
    return normalise(read_table(spark, path, fmt, schemas.PARTICIPANTS))


def long_values(df: DataFrame) -> DataFrame:
    """(id, column, value) with column 'actual' or 'perceived'; value NULL when missing."""
    return describe.melt(df, ["id"], COLUMNS)


# ---------------------------------------------------------------------------------------
# Audit and profile
# ---------------------------------------------------------------------------------------

def screen_time_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each column spells missing values: sentinel -1, NULL or NaN, positives, the rest."""
    raw = load(spark, data_dir, "participants")
    long = describe.melt(raw, [], COLUMNS)
    v = F.col("value")
    nan = F.isnan(v)
    return long.groupBy("column").agg(
        F.count_if(v == -1).alias("sentinel"),
        F.count_if((v > 0) & ~nan).alias("positive"),
        F.count_if(v.isNull() | nan).alias("empty"),
        F.count_if(v.isNotNull() & ~nan & (v != -1) & (v <= 0)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def screen_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, range, exact quartiles and skewness of each column's observed values."""
    p = describe.profile(long_values(participants(spark, data_dir)), ["column"])
    return p.select("column", "n", "mean", "sd", "min", "q1", "median", "q3", "max", "skewness")


def screen_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal bins over each column's observed range, empty bins included."""
    return describe.histogram(long_values(participants(spark, data_dir)), ["column"], bins=20)


def screen_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each column's observed values on a 200-point grid."""
    return describe.kernel_density(long_values(participants(spark, data_dir)), ["column"], points=200)


def screen_time_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed values strictly outside their column's 1.5·IQR fences."""
    out = outliers.iqr_outliers(long_values(participants(spark, data_dir)), ["column"])
    return out.select("id", "column", "value", "lower", "upper")


def screen_time_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles from one-pass sketches, for inputs too large to sort."""
    long = long_values(participants(spark, data_dir))
    return approx_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["column"])


# ---------------------------------------------------------------------------------------
# Imputation of the actual screen time
# ---------------------------------------------------------------------------------------

def _actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants(spark, data_dir).select("id", F.col(ACTUAL).alias("actual"))


def screen_time_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing actual screen times filled with the observed mean."""
    return impute.impute_mean(_actual(spark, data_dir), "actual")


def screen_time_imputed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that filling with the mean changes, before and after: (id, column, left, right)."""
    return table_diff(_actual(spark, data_dir), screen_time_impute_mean(spark, data_dir), ["id"])


def screen_time_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing actual screen times filled with the exact observed median."""
    return impute.impute_median(_actual(spark, data_dir), "actual")


def screen_time_impute_rounded_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing actual screen times filled with the mode of the values rounded to 0.1 h."""
    return impute.impute_rounded_mode(_actual(spark, data_dir), "actual", digits=1)


def screen_time_impute_random_donor(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Missing actual screen times filled by seeded draws from values at or below the upper fence."""
    return impute.impute_random_donor(_actual(spark, data_dir), "actual", "id", seed=seed)


def imputed_versions(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """(method, id, value): the observed values, and the column filled by each method."""
    base = _actual(spark, data_dir)
    versions = {
        "original": base.where(F.col("actual").isNotNull()),
        "mean": impute.impute_mean(base, "actual"),
        "median": impute.impute_median(base, "actual"),
        "rounded_mode": impute.impute_rounded_mode(base, "actual", digits=1),
        "random_donor": impute.impute_random_donor(base, "actual", "id", seed=seed),
    }
    out = None
    for name, df in versions.items():
        part = df.select(F.lit(name).alias("method"), "id", F.col("actual").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def screen_time_imputation_comparison(
    spark: SparkSession, data_dir: str, seed: int = 0, side_outputs: str | None = None,
) -> DataFrame:
    """Each version's moments and its pooled t test against the published sample; the
    version with the highest p is marked closest (ties: first method name).

    With ``side_outputs``, the histogram and density of every version are written there.
    """
    base = _actual(spark, data_dir)
    fills = {
        "original": spark.range(1).select(F.lit(None).cast("double").alias("_fill")),
        "mean": impute.mean_fill(base, "actual"),
        "median": impute.median_fill(base, "actual"),
        "rounded_mode": impute.rounded_mode_fill(base, "actual", digits=1),
    }
    named = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("method"), "_fill") for name, df in fills.items()])
    drawn = impute.impute_random_donor(base, "actual", "id", seed=seed).where(F.col("actual").isNotNull())
    stats = impute.moments_when_filled(base, "actual", named).where("n > 0").unionByName(
        drawn.groupBy(F.lit("random_donor").alias("method")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean"), F.stddev_samp("actual").alias("sd")
        )
    )
    tested = inference.pooled_t_test_vs_moments(stats, PUBLISHED_MEAN, PUBLISHED_SD, PUBLISHED_N)
    best = tested.where(F.col("p").isNotNull()).agg(
        F.min_by("method", F.struct(-F.col("p"), F.col("method"))).alias("_best"),
    )
    out = tested.crossJoin(F.broadcast(best)).withColumn("closest", F.coalesce(F.col("method") == F.col("_best"), F.lit(False)))
    if side_outputs is not None:
        long = imputed_versions(spark, data_dir, seed).select("method", "value")
        write_table(describe.histogram(long, ["method"], bins=20), f"{side_outputs}/histogram")
        write_table(describe.kernel_density(long, ["method"], points=200), f"{side_outputs}/density")
    return out.select("method", "n", "mean", "sd", "t", "p", "closest")


# ---------------------------------------------------------------------------------------
# Tests
# ---------------------------------------------------------------------------------------

def screen_time_vs_published_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t test of each column's observed values against the published sample."""
    long = long_values(participants(spark, data_dir)).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    out = inference.pooled_t_test_vs_moments(stats, PUBLISHED_MEAN, PUBLISHED_SD, PUBLISHED_N)
    return out.select("column", "n", "mean", "sd", "t", "dof", "p")


def screen_time_by_phone_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do iPhone and Android users differ in mean screen time? A pooled two-sample t test
    per column over observed values (participants without a phone system are left out).

    Columns: column, n1/mean1/sd1 (iPhone), n2/mean2/sd2 (android), t, dof, p.
    """
    long = describe.melt(participants(spark, data_dir), ["id", "phone_system"], COLUMNS)
    obs = long.where(F.col("value").isNotNull() & F.col("phone_system").isin("iPhone", "android"))

    def side(system: str, k: int) -> DataFrame:
        return obs.where(F.col("phone_system") == system).groupBy("column").agg(
            F.count(F.lit(1)).alias(f"n{k}"), F.avg("value").alias(f"mean{k}"), F.stddev_samp("value").alias(f"sd{k}")
        )
    both = side("iPhone", 1).join(side("android", 2), "column")
    out = inference.pooled_t_test(both)
    return out.select("column", "n1", "mean1", "sd1", "n2", "mean2", "sd2", "t", "dof", "p")


def intense_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose actual screen time is at least mean + 1 sample sd."""
    flagged = outliers.sigma_flags(_actual(spark, data_dir).withColumnRenamed("actual", "value"), [], 1.0, inclusive=True)
    return flagged.where("flagged").select("id", F.col("value").alias("actual"), "threshold")


def screen_time_perception_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far people misjudge their own screen time: everyone, intense users and the others.

    The gap is perceived minus actual use, tested against zero with a paired t test. Who is
    an intense user depends on all observed actual times, also where the perceived one is
    missing.
    """
    flagged = outliers.sigma_flags(participants(spark, data_dir).withColumnRenamed(ACTUAL, "value"), [], 1.0, inclusive=True)
    both = flagged.where(F.col("value").isNotNull() & F.col(PERCEIVED).isNotNull())
    groups = F.array(F.lit("all"), F.when(F.col("flagged"), F.lit("intense")).otherwise(F.lit("other")))
    gaps = both.select(
        F.explode(groups).alias("group"), F.col("value").alias("actual"), F.col(PERCEIVED).alias("perceived"), (F.col(PERCEIVED) - F.col("value")).alias("gap")
    )

    def varies(c: str):
        return F.min(c) < F.max(c)

    stats = gaps.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("actual").alias("mean_actual"),
        F.avg("perceived").alias("mean_perceived"),
        F.avg("gap").alias("mean_gap"),
        # Rounding can leave equal gaps a tiny deviation, so constancy is read off the range.
        F.when(varies("gap"), F.stddev_samp("gap")).when(F.count(F.lit(1)) > 1, F.lit(0.0)).alias("sd_gap"),
        F.avg((F.col("gap") < 0).cast("double")).alias("under_share"),
        F.when(varies("actual") & varies("perceived"), F.corr("actual", "perceived")).alias("correlation"),
    )
    t = F.when(F.col("sd_gap") > 0, F.col("mean_gap") / (F.col("sd_gap") / F.sqrt("n")))
    tested = stats.withColumn("t", t).withColumn("p", t_two_sided_p("t", F.col("n") - 1))
    return tested.select("group", "n", "mean_actual", "mean_perceived", "mean_gap", "sd_gap", "under_share", "t", "p", "correlation")


def _missingness_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants with an observed actual time: perceived missing? intense (strictly above)?"""
    df = participants(spark, data_dir).where(F.col(ACTUAL).isNotNull())
    flagged = outliers.sigma_flags(df.withColumnRenamed(ACTUAL, "value"), [], 1.0, inclusive=False)
    return flagged.select(
        F.col(PERCEIVED).isNull().alias("perceived_missing"), F.col("flagged").alias("intense")
    )


def missingness_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (perceived missing, intense use) over the levels that occur, zeros included."""
    return describe.crosstab(_missingness_rows(spark, data_dir), "perceived_missing", "intense")


def perceived_missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of the missingness crosstab (Yates-corrected at 1 dof)."""
    table = missingness_crosstab(spark, data_dir)
    return inference.chi_square_independence(table, "perceived_missing", "intense")


def missingness_mechanism(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """What the chi-square test says about why perceived screen time is missing.

    Actual use is observed. If missing answers go with intense use (p < alpha), they are
    'missing at random given observed use': analyses should adjust for it. Otherwise there is
    'no evidence of dependence'. Whether answers are missing because of the perceived time
    itself can't be tested from these data, so ``mnar_excluded`` is always false.
    """
    test = perceived_missingness_test(spark, data_dir)
    return test.select(
        "statistic", "dof", "p", "n", F.lit(alpha).alias("alpha"),
        F.when(F.col("p") < alpha, F.lit("missing at random given observed use"))
        .otherwise(F.lit("no evidence of dependence")).alias("mechanism"),
        F.lit(False).alias("mnar_excluded"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_SQL_LONG = """
WITH p AS (
  SELECT id,
         CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time)
                   OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS a,
         CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time)
                   OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS pe
  FROM participants
), l AS (
  SELECT id, 'actual' AS "column", a AS value FROM p WHERE a IS NOT NULL
  UNION ALL
  SELECT id, 'perceived', pe FROM p WHERE pe IS NOT NULL
)
"""

SCREEN_TIME_PROFILE_SQL = _SQL_LONG + """
SELECT "column", count(*) AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skewness
FROM l GROUP BY 1
"""

SCREEN_TIME_IQR_OUTLIERS_SQL = _SQL_LONG + """
, f AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1
)
SELECT id, "column", value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM l JOIN f USING ("column")
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

SCREEN_TIME_MISSING_AUDIT_SQL = """
WITH l AS (
  SELECT 'actual' AS "column", actual_average_screen_time AS v FROM participants
  UNION ALL SELECT 'perceived', perceived_average_screen_time FROM participants
)
SELECT "column",
       count(*) FILTER (WHERE v = -1) AS sentinel,
       count(*) FILTER (WHERE v > 0 AND NOT isnan(v)) AS positive,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS empty,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -1 AND v <= 0) AS other,
       count(*) AS total
FROM l GROUP BY 1
"""

IMPUTE_MEAN_SQL = _SQL_LONG + """
SELECT id, coalesce(a, (SELECT avg(a) FROM p)) AS actual FROM p
"""

IMPUTE_MEDIAN_SQL = _SQL_LONG + """
SELECT id, coalesce(a, (SELECT quantile_cont(a, 0.5) FROM p)) AS actual FROM p
"""

IMPUTE_ROUNDED_MODE_SQL = _SQL_LONG + """
, m AS (
  SELECT round_even(a * 10, 0) / 10 AS r, count(*) AS c FROM p WHERE a IS NOT NULL GROUP BY 1
)
SELECT id, coalesce(a, (SELECT r FROM m ORDER BY c DESC, r ASC LIMIT 1)) AS actual FROM p
"""

IMPUTE_RANDOM_DONOR_SQL = _SQL_LONG + """
, f AS (SELECT quantile_cont(a, 0.75) + 1.5 * (quantile_cont(a, 0.75) - quantile_cont(a, 0.25)) AS upper FROM p),
d AS (
  SELECT row_number() OVER (ORDER BY id) - 1 AS k, a FROM p WHERE a IS NOT NULL AND a <= (SELECT upper FROM f)
),
m AS (SELECT count(*) AS m FROM d)
SELECT p.id, coalesce(p.a, d.a) AS actual
FROM p LEFT JOIN d
  ON p.a IS NULL AND d.k = (('0x' || substr(md5('0:' || CAST(p.id AS VARCHAR)), 1, 8))::UBIGINT % (SELECT m FROM m))
"""

INTENSE_USERS_SQL = _SQL_LONG + """
, t AS (SELECT avg(a) + stddev_samp(a) AS threshold FROM p)
SELECT id, a AS actual, threshold FROM p, t WHERE a >= threshold
"""

MISSINGNESS_CROSSTAB_SQL = _SQL_LONG + """
, t AS (SELECT avg(a) + stddev_samp(a) AS threshold FROM p),
r AS (SELECT pe IS NULL AS perceived_missing, coalesce(a > threshold, false) AS intense FROM p, t WHERE a IS NOT NULL),
c AS (SELECT perceived_missing, intense, count(*) AS n FROM r GROUP BY 1, 2)
SELECT x.perceived_missing, y.intense, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT perceived_missing FROM c) x CROSS JOIN (SELECT DISTINCT intense FROM c) y
LEFT JOIN c ON c.perceived_missing = x.perceived_missing AND c.intense = y.intense
"""

T_TEST_STATS_SQL = _SQL_LONG + """
SELECT "column", count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd FROM l GROUP BY 1
"""

PARTICIPANT_INGEST_SQL = """
SELECT id,
       CASE WHEN lower(CAST(actual_average_screen_time AS VARCHAR)) = 'nan' OR actual_average_screen_time = -1
            THEN NULL ELSE actual_average_screen_time END AS actual_average_screen_time,
       CASE WHEN lower(CAST(perceived_average_screen_time AS VARCHAR)) = 'nan' OR perceived_average_screen_time = -1
            THEN NULL ELSE perceived_average_screen_time END AS perceived_average_screen_time,
       phone_system
FROM participants
"""
