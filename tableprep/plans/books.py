"""Programming-book listings: cleaning, univariate outliers and density outliers.

The listings are scraped text. Review counts carry thousands separators, prices are text
with junk, and page counts and ratings have gaps. *Clean* listings are those whose four
numeric fields (price, pages, rating, reviews) all parse. Univariate outliers use the
1.5·IQR fences of each field; multivariate outliers are the noise points of density
clustering over every pair (eps 0.8) and every triple (eps 1.4) of the five standardised
features (the four numbers and the binding type's code), with at least 4 neighbours.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.numeric import coerce_number, parse_grouped_integer
from tableprep.operators import density, describe, outliers
from tableprep.sources import schemas
from tableprep.sources.readers import load, read_table
from tableprep.sources.writers import write_table

NUMERIC = ["Price", "Number_Of_Pages", "Rating", "Reviews"]
FEATURES = ["Price", "Number_Of_Pages", "Rating", "Reviews", "Type"]
Z_NAMES = {"Price": "z_price", "Number_Of_Pages": "z_pages", "Rating": "z_rating", "Reviews": "z_reviews", "Type": "z_type"}
MISSING_TYPE = "nan"  # a missing binding type is its own category, spelled as pandas prints it
PAIR_EPS, TRIPLE_EPS, MIN_SAMPLES = 0.8, 1.4, 4


def clean_listings(raw: DataFrame) -> DataFrame:
    """Parse the four numeric fields and keep listings where all four parse.

    A review count that is not digits once commas are removed fails the job.
    """
    types = dict(raw.dtypes)
    parsed = raw.select(
        "id", "Book_title",
        coerce_number("Price", types["Price"]).alias("Price"),
        coerce_number("Number_Of_Pages", types["Number_Of_Pages"]).alias("Number_Of_Pages"),
        coerce_number("Rating", types["Rating"]).alias("Rating"),
        parse_grouped_integer("Reviews", "review count").alias("Reviews"),
        "Type",
    )
    return parsed.dropna(subset=NUMERIC)


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(load(spark, data_dir, "prog_books"))


def books_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean listings with typed numeric fields; titles and types unchanged."""
    df = clean_books(spark, data_dir)
    if output is None:
        return df
    write_table(df, output)
    return spark.read.parquet(output)


def read_books_file(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The scraped CSV (with a header) as delivered, cleaned; optionally written out."""
    df = clean_listings(read_table(spark, path, "csv", schemas.PROG_BOOKS_FILE, allowed=("csv",)))
    if output is not None:
        write_table(df, output)
    return df


def book_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first listings by id, as stored (a top-k: only ``rows`` rows ever leave a task)."""
    top = load(spark, data_dir, "prog_books").orderBy("id").limit(rows)
    return top.select(
        (F.row_number().over(Window.orderBy("id")) - 1).cast("int").alias("position"), "*"
    )


def book_types_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct binding types in order of first appearance (by id), NULL included.

    The window runs over the aggregated table, one row per distinct type.
    """
    types = load(spark, data_dir, "prog_books").groupBy("Type").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    return types.select(
        F.col("Type").alias("type"), "first_id",
        (F.row_number().over(Window.orderBy("first_id")) - 1).cast("int").alias("position"), "n",
    )


def _type_text(df: DataFrame) -> DataFrame:
    return df.withColumn("Type", F.coalesce(F.col("Type"), F.lit(MISSING_TYPE)))


def book_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..k-1 for the binding types of clean listings, in code-point order."""
    codes = outliers.label_codes(_type_text(clean_books(spark, data_dir)), "Type")
    return codes.select(F.col("Type").alias("type"), "code", "n")


def coded_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with ``Type`` replaced by its integer code (as double)."""
    clean = _type_text(clean_books(spark, data_dir))
    codes = outliers.label_codes(clean, "Type").select("Type", F.col("code").cast("double").alias("_code"))
    return clean.join(codes, "Type").withColumn("Type", F.col("_code")).drop("_code").withColumn(
        "Reviews", F.col("Reviews").cast("double")
    )


def book_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores (population sd) of the five features of every clean listing."""
    z = outliers.standardize(coded_books(spark, data_dir), {z: f for f, z in Z_NAMES.items()})
    return z.select("id", *Z_NAMES.values())


def _numeric_long(clean: DataFrame) -> DataFrame:
    return describe.melt(clean, ["id", "Book_title"], {c: c for c in NUMERIC}, name="feature")


def book_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with a field strictly outside its 1.5·IQR fences (exact quartiles)."""
    out = outliers.iqr_outliers(_numeric_long(clean_books(spark, data_dir)), ["feature"])
    return out.select("id", "feature", "value", "Book_title")


def book_approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same flags with quartiles from one-pass sketches, for very large listings."""
    out = outliers.iqr_outliers(_numeric_long(clean_books(spark, data_dir)), ["feature"], exact=False)
    return out.select("id", "feature", "value", "lower", "upper")


def book_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and flier counts of each numeric field."""
    return outliers.box_summary(_numeric_long(clean_books(spark, data_dir)), ["feature"])


def book_type_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles of each binding type, and its prices beyond the type's own fences."""
    prices = _type_text(clean_books(spark, data_dir)).select(F.col("Type").alias("type"), F.col("Price").alias("value"))
    fences = outliers.iqr_fences(prices, ["type"])
    beyond = prices.join(fences.select("type", "lower", "upper"), "type").groupBy("type").agg(
        F.count_if(F.col("value") < F.col("lower")).alias("low_outliers"),
        F.count_if(F.col("value") > F.col("upper")).alias("high_outliers"),
    )
    return fences.join(beyond, "type").select("type", "n", "q1", "median", "q3", "low_outliers", "high_outliers")


def book_repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles listed more than once, whatever their case and spacing, with their price range.

    Listings with an unreadable price count as listings but not for the range.
    """
    raw = load(spark, data_dir, "prog_books")
    title = F.trim(F.regexp_replace(F.lower("Book_title"), r"(?U)\s+", " "))
    listings = raw.select(title.alias("title"), "id", "Type", coerce_number("Price", dict(raw.dtypes)["Price"]).alias("price"))
    return listings.where(F.col("title") != "").groupBy("title").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.size(F.collect_set("Type")).alias("types"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    ).where(F.col("listings") > 1)


# ---------------------------------------------------------------------------------------
# Density clustering over feature combinations
# ---------------------------------------------------------------------------------------

def combos(size: int) -> list[tuple[str, ...]]:
    return list(itertools.combinations(FEATURES, size))


def combo_points(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    """(combo, id, x, raw): standardised and raw coordinates of every clean listing, for
    every combination of ``size`` features, as one long table (all combos in one job)."""
    coded = coded_books(spark, data_dir)
    z = outliers.standardize(coded, {f"_z_{f}": f for f in FEATURES})
    entries = [
        F.struct(
            F.lit("+".join(c)).alias("combo"),
            F.array(*[F.col(f"_z_{f}") for f in c]).alias("x"),
            F.array(*[F.col(f).cast("double") for f in c]).alias("raw"),
        )
        for c in combos(size)
    ]
    return z.select("id", F.explode(F.array(*entries)).alias("_e")).select("_e.combo", "id", "_e.x", "_e.raw")


def _counted(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    eps = PAIR_EPS if size == 2 else TRIPLE_EPS
    return density.neighbour_counts(combo_points(spark, data_dir, size), eps, MIN_SAMPLES, size)


def book_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours within the clustering radius for every clean listing and combination."""
    cols = ["combo", "id", "neighbours", "core"]
    return _counted(spark, data_dir, 2).select(*cols).unionByName(_counted(spark, data_dir, 3).select(*cols))


def _flagged(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    """Points with their core flag only (no full neighbour counts)."""
    eps = PAIR_EPS if size == 2 else TRIPLE_EPS
    return density.core_flags(combo_points(spark, data_dir, size), eps, MIN_SAMPLES, size)


def _noise(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    eps = PAIR_EPS if size == 2 else TRIPLE_EPS
    return density.noise_points(_flagged(spark, data_dir, size), eps, size)


def book_density_noise_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings left as noise by density clustering of each feature pair."""
    return _noise(spark, data_dir, 2).select("combo", "id", F.col("raw").alias("values"))


def book_density_noise_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings left as noise by density clustering of each feature triple."""
    return _noise(spark, data_dir, 3).select("combo", "id", F.col("raw").alias("values"))


def book_dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cluster labels of every clean listing for all pairs and triples."""
    out = []
    for size, eps in ((2, PAIR_EPS), (3, TRIPLE_EPS)):
        out.append(density.cluster_labels(_flagged(spark, data_dir, size), eps, size))
    return out[0].unionByName(out[1])


def book_outlier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlier finding per listing: fields beyond the fences, and how many pairs and
    triples call it density noise. Only listings flagged somewhere appear."""
    clean = clean_books(spark, data_dir)
    iqr = outliers.iqr_outliers(_numeric_long(clean), ["feature"]).select("id", "feature")
    order = F.array(*[F.lit(f) for f in NUMERIC])
    iqr = iqr.groupBy("id").agg(F.collect_set("feature").alias("_f")).select(
        "id", F.filter(order, lambda f: F.array_contains(F.col("_f"), f)).alias("iqr_features")
    )
    pairs = _noise(spark, data_dir, 2).groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("noise_pairs"))
    triples = _noise(spark, data_dir, 3).groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("noise_triples"))
    flagged = iqr.join(pairs, "id", "full_outer").join(triples, "id", "full_outer")
    return flagged.join(clean.select("id", "Book_title"), "id").select(
        "id", "Book_title",
        F.coalesce("iqr_features", F.array().cast("array<string>")).alias("iqr_features"),
        F.coalesce("noise_pairs", F.lit(0)).alias("noise_pairs"),
        F.coalesce("noise_triples", F.lit(0)).alias("noise_triples"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_SQL_CLEAN = """
WITH c AS (
  SELECT id, Book_title,
         CASE WHEN regexp_full_match(Price, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN CAST(trim(Price) AS DOUBLE) END AS Price,
         CASE WHEN lower(CAST(Number_Of_Pages AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(Number_Of_Pages AS DOUBLE) END AS Number_Of_Pages,
         CASE WHEN lower(CAST(Rating AS VARCHAR)) = 'nan' THEN NULL ELSE Rating END AS Rating,
         CAST(replace(Reviews, ',', '') AS BIGINT) AS Reviews,
         Type
  FROM prog_books
), clean AS (
  SELECT * FROM c WHERE Price IS NOT NULL AND Number_Of_Pages IS NOT NULL AND Rating IS NOT NULL AND Reviews IS NOT NULL
)
"""

BOOKS_INGEST_SQL = _SQL_CLEAN + "SELECT id, Book_title, Price, Number_Of_Pages, Rating, Reviews, Type FROM clean"

BOOK_TYPE_CODES_SQL = _SQL_CLEAN + """
SELECT t AS type, CAST(row_number() OVER (ORDER BY t COLLATE "C") - 1 AS INTEGER) AS code, n
FROM (SELECT coalesce(Type, 'nan') AS t, count(*) AS n FROM clean GROUP BY 1)
"""

BOOK_TYPES_FIRST_SEEN_SQL = """
SELECT Type AS type, min(id) AS first_id,
       CAST(row_number() OVER (ORDER BY min(id)) - 1 AS INTEGER) AS position, count(*) AS n
FROM prog_books GROUP BY Type
"""

_SQL_LONG = _SQL_CLEAN + """
, l AS (
  SELECT id, Book_title, 'Price' AS feature, Price AS value FROM clean
  UNION ALL SELECT id, Book_title, 'Number_Of_Pages', Number_Of_Pages FROM clean
  UNION ALL SELECT id, Book_title, 'Rating', Rating FROM clean
  UNION ALL SELECT id, Book_title, 'Reviews', CAST(Reviews AS DOUBLE) FROM clean
), f AS (
  SELECT feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1
)
"""

BOOK_IQR_OUTLIERS_SQL = _SQL_LONG + """
SELECT id, feature, value, Book_title FROM l JOIN f USING (feature)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

BOOK_BOX_SUMMARY_SQL = _SQL_LONG + """
SELECT feature, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(q1) - 1.5 * (any_value(q3) - any_value(q1)) AS lower_fence,
       any_value(q3) + 1.5 * (any_value(q3) - any_value(q1)) AS upper_fence,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS fliers
FROM l JOIN f USING (feature) GROUP BY feature
"""

BOOK_TYPE_PRICE_PROFILE_SQL = _SQL_CLEAN + """
, t AS (SELECT coalesce(Type, 'nan') AS type, Price FROM clean), f AS (
  SELECT type, count(*) AS n, quantile_cont(Price, 0.25) AS q1, quantile_cont(Price, 0.5) AS median,
         quantile_cont(Price, 0.75) AS q3 FROM t GROUP BY 1
)
SELECT type, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       count(*) FILTER (WHERE Price < q1 - 1.5 * (q3 - q1)) AS low_outliers,
       count(*) FILTER (WHERE Price > q3 + 1.5 * (q3 - q1)) AS high_outliers
FROM t JOIN f USING (type) GROUP BY type
"""

BOOK_REPEATED_TITLES_SQL = """
WITH l AS (
  SELECT trim(regexp_replace(lower(Book_title), '\\s+', ' ', 'g')) AS title, id, Type,
         CASE WHEN regexp_full_match(Price, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN CAST(trim(Price) AS DOUBLE) END AS price
  FROM prog_books
)
SELECT title, count(*) AS listings, list(id ORDER BY id) AS ids, CAST(count(DISTINCT Type) AS INTEGER) AS types,
       min(price) AS low_price, max(price) AS high_price
FROM l WHERE title <> '' GROUP BY title HAVING count(*) > 1
"""

BOOK_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS position, *
FROM (SELECT * FROM prog_books ORDER BY id LIMIT 5)
"""
