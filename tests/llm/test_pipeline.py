from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_does_its_part(spark, tmp_path):
    # Sentences made up for the test.
    rng = random.Random(4)
    syllables = ["ta", "ri", "mo", "en", "lu", "shi", "ke", "vor", "an", "del", "o", "is", "pe", "gu"]
    sentence = lambda: " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(12))
    text = lambda n: "\n".join(sentence() for _ in range(n))
    shared, item = text(4), text(3)
    clean = {i: text(12) for i in range(10)}
    docs = clean | {20: clean[3] + " end", 21: "spam spam spam " * 60, 22: text(3) + "\n" + item, 23: text(8) + "\n" + shared, 24: text(8) + "\n" + shared, 25: None, 26: ""}
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in docs.items()]
    spark.createDataFrame([*rows, (None, None, None, None, None)], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    at = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.dtypes == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        kept.append({r.doc_id: r.text for r in at.collect()})
    quality, lines, near, final = kept
    assert set(docs) - set(quality) == {21, 25, 26}
    assert shared in lines[23] and shared not in lines[24] and len(lines) == len(quality)
    assert set(lines) - set(near) <= {20, 24} and set(near) - set(final) == {22}
    assert all(final[i] == t for i, t in clean.items())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(final)
    none = at.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none_out = stage(spark, none, str(tmp_path))
        assert none_out.count() == 0
