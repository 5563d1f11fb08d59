from __future__ import annotations

import re

import pytest

from tableprep.llm import contamination
from tableprep.llm.contamination import find_benchmark, is_contaminated
from tests.llm.made_texts import SCHEMA, random_documents


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


@pytest.mark.parametrize(("window", "block"), [(13, 10**6), (5, 10**6), (5, 400), (2, 10**6)])
def test_hits_equal_a_plain_search(spark, window, block):
    docs = random_documents(window)
    items = [(i, t, "own") for i, (_, t, *_) in enumerate(random_documents(50, n=12, words=20))]
    items += [(70, "漢字", ""), (71, "G  hh", ""), (72, docs[5][1], ""), (72, docs[5][1], ""), (None, docs[6][1], "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string, contamination string")
    out = find_benchmark(spark.createDataFrame(docs, SCHEMA), benchmark, window=window, block_bytes=block, output="length")
    got = sorted(((r.doc_id, r.length.n_words, r.length.n_hit, tuple(r.length["items"]), r.bad) for r in out.withColumn("bad", is_contaminated("length")).collect()), key=repr)
    want = []
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item, passage, _ in items:
            w = words(passage)
            size = min(window, len(w))
            for a in range(len(w) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == w[a : a + size]:
                        hit.update(range(b, b + size))
                        found |= {str(item)} if item is not None else set()
        want.append((doc_id, len(own), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)))
    assert got == sorted(want, key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame(random_documents(1), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, none).where("contamination.n_hit > 0").count() == 0
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_benchmark(docs.limit(0), some).count() == 0


def test_copies_of_an_item_are_collected_once(spark, monkeypatch):
    sizes = []
    build = contamination.WindowIndex.__init__
    monkeypatch.setattr(contamination.WindowIndex, "__init__", lambda self, block, window: sizes.append(len(block)) or build(self, block, window))
    items = spark.createDataFrame([(1, "one two three")] * 50 + [(2, "four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero one two three")], "doc_id long, text string")
    contamination.find_benchmark(docs, items, window=3)
    assert sizes == [2]
