from __future__ import annotations

from collections import Counter

import pytest

from tableprep.llm.passages import COVERS, remove_repeated_passages
from tests.llm.made_texts import SCHEMA, random_documents


def plain(docs, window):
    texts = [(t or "").encode().split() for _, t, *_ in docs]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    rows = []
    for (doc_id, *_), w in zip(docs, texts, strict=True):
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        rows.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("window", "period", "vocabulary"), [(35, 21, 12), (9, 7, 12), (4, 3, 4), (31, 31, 12)])
def test_equals_a_plain_count_of_windows(spark, window, period, vocabulary):
    docs = random_documents(window, vocabulary=vocabulary)
    df = spark.createDataFrame(docs, SCHEMA).repartition(4)
    got = sorted(map(tuple, remove_repeated_passages(df, window=window, period=period).collect()), key=repr)
    assert got == plain(docs, window)


def test_covers_and_empty_table(spark):
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
