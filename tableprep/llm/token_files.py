"""Count documents and tokens in flat token files, which have no index.

A file is just token ids one after another; an end-of-document id closes each document.
Files are cut into blocks that tasks search in parallel. A document may begin blocks before
it ends, so a prefix scan over block summaries carries the last end and the number of
documents so far into each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.storage import open_storage
from tableprep.session import materialize

BLOCK_TOKENS = 4_000_000
TASK_TOKENS = 16_000_000


def _blocks(files: DataFrame, token_bytes: int, block_tokens: int) -> DataFrame:
    """(path, block, n_tokens): the blocks of each file."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for path in batch.column(0).to_pylist():
                storage, name = open_storage(path)
                n, rest = divmod(storage.get_file_info(name).size, token_bytes)
                if rest:
                    raise ValueError(f"{path} ends inside a token")
                tokens.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.int64())], ["path", "tokens"])

    sized = files.select("path").where("path is not null").distinct().mapInArrow(sizes, "path string, tokens long").where("tokens > 0")
    last = F.floor((F.col("tokens") - 1) / block_tokens)
    return sized.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")).select(
        "path", "block", F.least(F.lit(block_tokens), F.col("tokens") - F.col("block") * block_tokens).cast("long").alias("n_tokens")
    )


def scan_token_files(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens, closed): each document of the files in ``files.path``.

    ``document`` counts from 0 in each file, ``start`` is the position of its first token and
    ``n_tokens`` leaves the end id out. Two end ids in a row enclose an empty document. Tokens
    after the last end id are a document with ``closed`` false. Empty files have none. Paths
    that are null are skipped and repeated ones read once; other columns are ignored. A file
    whose size is no whole number of tokens raises ValueError.
    """
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                storage, name = open_storage(path)
                with storage.open_input_file(name) as source:
                    tokens = np.frombuffer(source.read_at(n * width, block * block_tokens * width), dtype=dtype)
                ends = np.flatnonzero(tokens == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([n], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "block", "n_tokens", "ends"],
                )

    # A block's row is few bytes but much work, so the number of tasks follows the tokens.
    blocks = materialize(_blocks(files, width, block_tokens), "blocks")
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    blocks = blocks.repartition(1 + tokens // TASK_TOKENS, "path", "block")
    found = materialize(blocks.mapInArrow(search, "path string, block long, n_tokens long, ends array<long>"), "ends")
    # The scan sees a few numbers for each block.
    summary = found.select("path", "block", "n_tokens", F.size("ends").alias("n_ends"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last_end"))
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "path",
        "block",
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("end_before"),
        F.lead("block").over(order).isNull().alias("is_last"),
    )
    # The end of the file closes what is left over.
    stop = F.col("block") * block_tokens + F.col("n_tokens")
    final = F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1), F.col("end_before"))
    cut = F.when(F.col("is_last") & (final + 1 < stop), F.array(stop)).otherwise(F.array().cast("array<long>"))
    spans = F.arrays_zip(F.concat("ends", cut).alias("end"), F.concat(F.array("end_before"), "ends").alias("previous"))
    documents = found.join(carried, ["path", "block"]).select(
        "path", "documents_before", F.size("ends").alias("n_ends"), F.posexplode(spans).alias("k", "span")
    )
    end, previous = F.col("span.end"), F.col("span.previous")
    return documents.where(end.isNotNull()).select(
        "path",
        (F.col("documents_before") + F.col("k")).alias("document"),
        (previous + 1).alias("start"),
        (end - previous - 1).alias("n_tokens"),
        (F.col("k") < F.col("n_ends")).alias("closed"),
    )
