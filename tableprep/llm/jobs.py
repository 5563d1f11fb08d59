"""Jobs over a folder of tables: each applies one operator to a whole table and reports on it.

Reports carry digests of the texts that an operator returns, so that runs can be compared
without keeping the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.contamination import find_benchmark, is_contaminated
from tableprep.llm.importance import resample
from tableprep.llm.languages import identify_language, learn_languages
from tableprep.llm.lines import remove_repeated_lines
from tableprep.llm.packing import pack
from tableprep.llm.passages import remove_repeated_passages
from tableprep.llm.quality import fitted_bands, quality_rules
from tableprep.llm.simhash import near_duplicates
from tableprep.llm.suffixes import remove_repeated_bytes
from tableprep.llm.tokens import token_pieces
from tableprep.llm.warc import PAGE_URN, read_archives, write_archives
from tableprep.session import materialize, scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def collection_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """The quality rules with compression limits that fit the texts labelled as good."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules("text", fitted_bands(docs, good))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    docs = _table(spark, data_dir, "documents")
    docs = docs.select("doc_id", collection_rules(spark, docs, data_dir).alias("rules"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return docs.select("doc_id", *[f"rules.{c}" for c in [*base, "ratio", "n_chunks", "n_bad_chunks"]])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``; a checksum stands for each piece's token ids."""
    pieces = token_pieces(docs, max_tokens=capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces, "pieces"), capacity)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and describe each record."""
    archives = write_archives(_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    page = lambda c: F.substring_index(c, PAGE_URN, -1).cast("long")
    return read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    cleaned = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of lines that occurred earlier."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    cleaned = remove_repeated_lines(docs)
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier."""
    cleaned = remove_repeated_bytes(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id among its near duplicates."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents whose words resemble those of the benchmark, drawn by weight."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; one in four plays no part in training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.probability").alias("score"))
