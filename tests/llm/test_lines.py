from __future__ import annotations

import random

import pytest

from tableprep.llm.lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, row_id string, lines int"


def plain(docs, window, long_words=50):
    """Walk through the documents by id and drop what a window, or a shorter run of many words, seen before covers."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        lines = [] if text is None else text.split("\n")
        worded = [i for i, x in enumerate(lines) if x.strip(" \t\n\r\x0b\x0c")]
        gone = set()
        for width in range(1, window + 1):
            for a in range(len(worded) - width + 1):
                run = tuple(lines[i] for i in worded[a : a + width])
                if width < window and sum(len(x.split()) for x in run) < long_words:
                    continue
                if run in seen:
                    gone.update(worded[a : a + width])
                seen.add(run)
        out[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


@pytest.mark.parametrize(("window", "seed"), [(3, 1), (3, 2), (2, 3), (1, 4), (5, 5)])
def test_equals_a_walk_in_order(spark, window, seed):
    rng = random.Random(seed)
    lines = ["a b", "c", "", "  ", "d é", "e", "f\r", "漢字"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(14))), "own", i) for i in range(60)]
    docs += [(60, None, "", 0), (61, "", "", 0), (62, "c\n" * 30, "", 0), (None, docs[3][1], None, None), (-4, docs[5][1], "", 0)]
    rng.shuffle(docs)
    out = remove_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(3), window=window)
    assert out.columns == ["doc_id", "text", "row_id", "lines"]
    got = out.collect()
    assert {r.doc_id: r.text for r in got} == plain(docs, window) and len(got) == len(docs)
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("window", "seed"), [(3, 6), (4, 7)])
def test_short_runs_of_many_words(spark, window, seed):
    rng = random.Random(seed)
    lines = ["a b", "c", "", "d é f g", "e", "h i j", "k", "l", "m", "n o"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(7))), "", i) for i in range(60)]
    out = remove_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(3), window=window, long_words=4)
    assert {r.doc_id: r.text for r in out.collect()} == plain(docs, window, 4) != plain(docs, window)


def test_copied_paragraphs(spark):
    one, half, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"h{i}" for i in range(25)), " ".join(f"o{i}" for i in range(25))
    docs = [(1, f"{one}\n{half}\n{other}"), (2, f"new\n{one}\nlines"), (3, f"{half}\n\n{other}\nend"), (4, f"{half}\nend"), (5, one)]
    out = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {1: docs[0][1], 2: "new\nlines", 3: "\nend", 4: f"{half}\nend", 5: ""}


def test_long_text(spark):
    body = "\n".join(f"line {i}" for i in range(50_000))
    out = remove_repeated_lines(spark.createDataFrame([(1, f"{body}\n\n{body}", "", 0)], SCHEMA)).first()
    assert out.text == f"{body}\n"


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(1, "a\nb\nc", "", 0)] * 3, SCHEMA)
    assert sorted(r.text for r in remove_repeated_lines(twice).collect()) == ["", "", "a\nb\nc"]
    assert remove_repeated_lines(twice.limit(0)).count() == 0
