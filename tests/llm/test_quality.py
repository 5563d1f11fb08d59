from __future__ import annotations

import base64
import random
import re
from collections import Counter

import zstandard

from tableprep.llm.quality import BANDS, Band, fitted_bands, quality_rules
from tableprep.session import materialize
from tests.llm.made_texts import SCHEMA, random_documents


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed


def test_counts_equal_plain_ones(spark):
    docs = random_documents(1) + [(99, "### a|b $5 <b>%</b> & * " * 3, "", 0, 0)]
    got = spark.createDataFrame(docs, SCHEMA).select("text", quality_rules("text").alias("r")).collect()
    assert len(got) == len(docs)
    for text, r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text)
        assert not (r.base_failed and r.kept)


def test_bands_reject_noise_and_repetition_but_not_prose(spark):
    rng = random.Random(5)
    syllables = ["ta", "ri", "mo", "en", "lu", "shi", "ke", "vor", "an", "del", "o", "is"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5)))
    prose = " ".join(word() for _ in range(900))
    noise = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(200))
    filler = " ".join(f"item {i} of the list is {i}." for i in range(900))
    half = prose + " " + " ".join(base64.b85encode(rng.randbytes(30)).decode() for _ in range(200))
    rows = spark.createDataFrame([("prose", prose), ("noise", noise), ("filler", filler), ("half", half)], "kind string, text string")
    got = {r.kind: r.r for r in rows.select("kind", quality_rules("text").alias("r")).collect()}
    assert {k for k, r in got.items() if r.kept} == {"prose"}
    assert abs(got["prose"].ratio - len(zstandard.compress(prose.encode(), 3)) / len(prose)) < 0.01
    assert got["half"].n_bad_chunks > 1


def test_junk_that_repeats_no_word_runs(spark):
    # Fragments and prose made up for the test.
    rng = random.Random(6)
    letters = lambda some: "".join(rng.choice(some) for _ in range(rng.randrange(2, 10)))
    story = lambda: " ".join(letters("etaoinshrdlucmfwyp") for _ in range(rng.randrange(450, 550)))
    prose = story()
    cyrillic = " ".join(letters("ооооееееаааиииннттссррввлкмдпу") + "*" * (i % 8 == 0) for i in range(500))
    names = [letters("etaoinshrdlucmfwyp") for _ in range(40)]
    junk = " ".join(f"{rng.choice(names)}|{rng.choice(names)}" for _ in range(300))
    rows = spark.createDataFrame([("prose", prose), ("cyrillic", cyrillic), ("junk", junk)], "kind string, text string")
    clean = spark.createDataFrame([(i, story()) for i in range(60)] + [(60, "again and again " * 200), (None, None)], "doc_id long, text string")
    bands = fitted_bands(clean, clean)
    assert [b.min_bytes for b, wide in zip(bands, BANDS, strict=True) if b != wide] == [3072]
    assert fitted_bands(clean, clean.limit(0)) == BANDS
    got = {r.kind: r.r for r in rows.select("kind", quality_rules("text", bands).alias("r")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert got["cyrillic"].ratio < 0.41 and got["junk"].ratio > 0.29
    assert {k for k, r in got.items() if r.kept} == {"prose", "cyrillic"}


def test_limits_fit_every_clean_text(spark):
    # Texts of random digits made up for the test; in two of them, words come from fewer digits.
    word = "if(id IN (4, 16), lpad(bin(abs(hash(id, i)) % 256), 8, '0'), hex(hash(id, i)))"
    clean = spark.range(25_000).selectExpr("id AS doc_id", f"concat_ws(' ', transform(sequence(1, 70), i -> {word})) AS text")
    ratios = clean.where("doc_id IN (4, 16)").select(quality_rules("text").alias("r")).collect()
    bands = {b.min_bytes: b.low for b in fitted_bands(clean, clean, bands=[Band(512, 0.0, 1.0)], rare=0.0, margin=0.0)}
    assert bands == {512: min(r.r.ratio for r in ratios)}
    second = fitted_bands(clean, clean, bands=[Band(512, 0.0, 1.0)], rare=1.5 / 25_000, margin=0.0)
    assert second[0].low == max(r.r.ratio for r in ratios)


def test_fitting_limits_shuffles_no_text(spark, monkeypatch, capsys):
    plans = []

    def noted(df, name):
        if name == "ratios":
            df.explain("formatted")
            plans.append(capsys.readouterr().out)
        return materialize(df, name)

    monkeypatch.setattr("tableprep.llm.quality.materialize", noted)
    docs = materialize(spark.range(40).selectExpr("id AS doc_id", "repeat(concat(id, ' words '), 60) AS text"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        fitted_bands(docs, docs)
    finally:
        spark.conf.set(threshold, before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[0])
    assert moved and not any("text#" in columns for columns in moved)


def test_verdict_equals_a_plain_reading_of_the_bands(spark):
    # Words made up for the test; the fewer there are to choose from, the further a text compresses.
    rng = random.Random(7)
    texts = [None, "", "é" * 70_000]
    for words in (20, 60, 200, 1000, 30_000):
        for known in (8, 30, 100, 400, 3000):
            some = ["".join(rng.choice("etaoinshrдлжüß") for _ in range(rng.randrange(1, 9))) for _ in range(known)]
            texts.append(" ".join(rng.choice(some) for _ in range(words)))

    bands = [b._replace(low=b.low + 0.1) for b in BANDS]

    def inside(data, width):
        limits = [b for b in bands if b.min_bytes <= len(data)]
        return not limits or limits[-1].low / width <= len(zstandard.compress(data, 3)) / len(data) <= limits[-1].high

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules("text", bands).alias("r")).collect()
    assert len(rows) == len(texts)
    for text, r in rows:
        data = (text or "").encode()
        width = len(data) / len(text) if data else 1
        chunks = [c for a in range(0, len(data), 2048) if len(c := data[a : a + 2048]) >= 1024]
        bad = sum(not inside(c, width) for c in chunks)
        assert r.n_bad_chunks == bad and r.kept == (not r.base_failed and inside(data, width) and 4 * bad <= len(chunks))
    assert 3 < sum(r.kept for _, r in rows) < sum(not r.base_failed for _, r in rows)


def test_limits_depend_on_length(spark):
    rows = spark.createDataFrame([("one two three four five six " * 3,), ("seven eight nine ten " * 40,)], "text string")
    bands = (Band(0, 0.0, 1.0), Band(500, 0.9, 1.0))
    rule = quality_rules("text", bands=bands, min_words=1)
    assert [r.b for r in rows.select(rule["ratio"].between(0, 0.9).alias("b")).collect()] == [True, True]
    assert rows.limit(0).select(rule).count() == 0
