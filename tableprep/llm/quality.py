"""Quality rules for documents: repetition counts and zstandard compression bands.

A text that compresses far better than prose of its length repeats itself, one that hardly
compresses is noise (encoded data, random characters). How well prose compresses depends on
how much of it there is, so each length has limits of its own. Fixed chunks are judged like
short texts, which finds a bad half that the ratio of the whole document would hide.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.ranking import exact_quantiles
from tableprep.session import materialize


class Band(NamedTuple):
    """Texts of at least ``min_bytes`` should compress to between ``low`` and ``high`` of their size."""

    min_bytes: int
    low: float
    high: float


#: For zstandard level 3: wide enough for prose of any kind. Manuals and laws compress much
#: further than stories, so narrower limits must fit a collection, see :func:`fitted_bands`.
BANDS = (
    Band(256, 0.40, 0.92),
    Band(384, 0.40, 0.92),
    Band(512, 0.36, 0.86),
    Band(768, 0.36, 0.86),
    Band(1024, 0.32, 0.80),
    Band(1536, 0.32, 0.80),
    Band(2048, 0.29, 0.75),
    Band(3072, 0.29, 0.75),
    Band(4096, 0.26, 0.72),
    Band(6144, 0.26, 0.72),
    Band(8192, 0.26, 0.72),
    Band(12288, 0.26, 0.72),
    Band(16384, 0.22, 0.70),
    Band(32768, 0.22, 0.70),
    Band(65536, 0.18, 0.70),
)

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_bad_chunks long, base_failed boolean, kept boolean"
)


def repeated_words(words: list, window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    run = ids[:n]
    for k in range(1, window):
        run = np.unique(run * len(seen) + ids[k : k + n], return_inverse=True)[1]
    often = np.flatnonzero(np.bincount(run)[run] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(window):
        covered[often + k] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def _outside(ratio: float, size: int, letter: float, bands: Sequence[Band]) -> bool:
    """Whether a text of ``size`` bytes, with ``letter`` characters to a byte, leaves its band.

    Alphabets with two bytes a letter compress further, so their lower limit is lower in proportion.
    """
    band = next((b for b in reversed(bands) if size >= b.min_bytes), None)
    return band is not None and not band.low * letter <= ratio <= band.high


def quality_rules(
    text: Column | str,
    bands: Sequence[Band] = BANDS,
    chunk_bytes: int = 2048,
    max_bad_chunks: float = 0.25,
    level: int = 3,
    min_words: int = 50,
) -> Column:
    """A struct of measures and verdicts for each text; ``kept`` is the final verdict.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated
    three-word runs. Other texts are kept if the whole text's ratio lies inside the band of
    its length (``bands``, ascending) and at most ``max_bad_chunks`` of its ``chunk_bytes``
    chunks lie outside theirs. A last chunk under half that size is left out. Texts shorter
    than the first band are not judged by compression.

    A null or empty text has no words and fails. Equal texts get equal results. The rule
    looks at one row at a time, so tables of any size, also empty ones, need no shuffle.
    """
    bands = tuple(bands)

    @F.pandas_udf(RESULT)
    def rules(texts: pd.Series) -> pd.DataFrame:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=level).compress
        rows = []
        for text in texts:
            text = text or ""
            data = text.encode()
            words = data.split()
            letter = len(text) / len(data) if data else 1.0
            n_repeat = repeated_words(words)
            base_failed = len(words) < min_words or 100 * n_repeat > 50 * len(words)
            ratio = len(squeeze(data)) / len(data) if data else 0.0
            starts = range(0, len(data) - chunk_bytes // 2 + 1, chunk_bytes)
            chunks = [data[a : a + chunk_bytes] for a in starts]
            bad = sum(_outside(len(squeeze(c)) / len(c), len(c), letter, bands) for c in chunks)
            kept = not base_failed and not _outside(ratio, len(data), letter, bands) and bad <= max_bad_chunks * len(chunks)
            rows.append(
                (
                    len(words),
                    len(text) - sum(map(text.count, WHITE)),
                    sum(map(text.count, SYMBOLS)),
                    repeated_lines(text),
                    n_repeat,
                    ratio,
                    len(chunks),
                    bad,
                    base_failed,
                    kept,
                )
            )
        return pd.DataFrame(rows, columns=[field.split()[0] for field in RESULT.split(", ")])

    return rules(text)


def fitted_bands(
    docs: DataFrame,
    clean: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bands: Sequence[Band] = BANDS,
    rare: float = 0.001,
    margin: float = 0.02,
    least: int = 30,
) -> tuple[Band, ...]:
    """``bands`` with lower limits raised to just under the ratios of a collection's clean texts.

    ``clean`` names such texts by ``id_col``, and each of them counts. Each limit lies
    ``margin`` of its value under what all but ``rare`` of the texts of its length reach. Texts
    that fail the base rule don't count. A length with fewer than ``least`` clean texts keeps
    its limit, and no limit is ever lowered.
    """
    chosen = clean.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
    size = F.octet_length(text_col)
    step = F.array_max(F.filter(F.lit([b.min_bytes for b in bands]), lambda m: m <= size))
    rules = docs.where(step.isNotNull()).select(
        F.col(id_col).alias("id"), step.alias("step"), (size / F.char_length(text_col)).alias("width"), quality_rules(text_col, bands=()).alias("rules")
    )
    # Texts are measured where they are read, so that the join moves a few numbers for each and no text.
    ratio = F.when(~F.col("rules.base_failed"), F.col("rules.ratio") * F.col("width"))
    measured = materialize(rules.select("id", "step", ratio.alias("ratio")).join(chosen, "id").select("step", "ratio"), "ratios")
    limits = exact_quantiles(measured, "ratio", {"limit": rare}, by=["step"]).where(F.col("n") >= least)
    # A quantile can lie between two texts; the lower one counts.
    lowest = measured.join(F.broadcast(limits), "step").where("ratio <= limit").groupBy("step").agg(F.max("ratio").alias("ratio"))
    found = {r.step: r.ratio * (1 - margin) for r in lowest.collect()}
    return tuple(b._replace(low=min(b.high, max(b.low, found.get(b.min_bytes, 0.0)))) for b in bands)
