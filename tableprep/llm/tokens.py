"""Byte-pair token ids of documents, cut into pieces that fit a model's context."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Tokens gathered before a batch of rows is handed to Spark.
BATCH_TOKENS = 4_000_000


@cache
def load_encoding(folder: str, name: str = "byte_bpe_50k"):
    """The encoding of a rank file; ``END_OF_TEXT`` in a text is a token of its own.

    The ids equal those of the ``tokenizers`` file of the same name, at a quarter of its time.
    """
    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@cache
def load_tokenizer(folder: str, name: str = "byte_bpe_50k", plain: bool = False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    tokenizer.encode_special_tokens = plain
    return tokenizer


def token_ids(text: str, folder: str, plain: bool = False) -> np.ndarray:
    """The ids of one text. With ``plain``, ``END_OF_TEXT`` is text like any other.

    Very long runs of white space are beyond ``tiktoken``, so ``tokenizers`` takes such a text.
    """
    try:
        return load_encoding(folder).encode_to_numpy(text, allowed_special=set() if plain else "all", disallowed_special=())
    except ValueError:
        return np.array(load_tokenizer(folder, plain=plain).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def token_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 2048,
    end_id: int = 0,
    folder: str | None = None,
    plain: bool = False,
) -> DataFrame:
    """(id, piece, start, length, ids): each document's token ids, ``end_id`` last, in pieces.

    Only documents over ``max_tokens`` are cut. All their pieces but the first, which takes
    the remainder, are full. ``ids`` holds little-endian unsigned 32-bit numbers. A null or
    empty text is just ``end_id``. Repeated rows give repeated pieces, and other columns are
    left out. ``folder`` holds the vocabulary; the default is the environment's TOKENIZER_DIR.
    With ``plain``, a text that mentions ``END_OF_TEXT`` gets no end marker there.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for n, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", folder, plain), end_id).astype("<u4")
                ends = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
                for piece, end in enumerate(ends):
                    start = ends[piece - 1] if piece else 0
                    rows.append((n, piece, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield table(batch, rows)
                    rows, held = [], 0
            yield table(batch, rows)

    def table(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        n, piece, start, length, ids = zip(*rows, strict=True) if rows else ([],) * 5
        columns = [
            batch.column(0).take(pa.array(n, pa.int64())),
            pa.array(piece, pa.int32()),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array(ids, pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary"
    )
