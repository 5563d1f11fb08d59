"""From raw documents to packed training sequences, one cleaning step after another.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the
shared checkpoint folder before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.contamination import find_benchmark, is_contaminated
from tableprep.llm.jobs import collection_rules, pack_documents
from tableprep.llm.lines import remove_repeated_lines
from tableprep.llm.simhash import drop_near_duplicates
from tableprep.llm.tables import free_name
from tableprep.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(collection_rules(spark, docs, sf_dir)["kept"])


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one holds."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold a noticeable share of benchmark text."""
    mark = free_name(docs, "contamination")
    marked = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), output=mark)
    return marked.where(~is_contaminated(mark)).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``sf_dir/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
