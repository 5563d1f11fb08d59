from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tableprep.llm.packing import best_fit, pack
from tableprep.llm.tokens import token_pieces
from tests.llm.made_texts import SCHEMA, random_documents


def one_by_one(lengths, capacity):
    """How many sequences best-fit-decreasing opens when it places pieces singly."""
    rooms: list[int] = []
    for x in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= x]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - x)
    return len(rooms)


def check(rows, capacity):
    by = defaultdict(list)
    for length, sequence, offset in rows:
        by[sequence].append((offset, length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


@pytest.mark.parametrize("seed", range(4))
def test_as_tight_as_single_best_fit(spark, seed):
    rng = random.Random(seed)
    lengths = [min(64, int(rng.paretovariate(0.7))) for _ in range(700)] + [rng.choice([33, 31])] * 300
    df = spark.createDataFrame([(i, n, "x", None) for i, n in enumerate(lengths)], "id long, length long, offset string, rank int").repartition(5)
    got = pack(df, 64).collect()
    assert sorted((r.id, r.length) for r in got) == list(enumerate(lengths))
    assert check([(r.length, r.sequence_id, r.offset) for r in got], 64) == one_by_one(lengths, 64)


def test_edges(spark):
    empty = spark.createDataFrame([], "length long")
    assert pack(empty).count() == 0 and len(best_fit({}, 8)) == 0
    for bad in (0, 9, None):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(bad,), (3,)], "length long"), 8)


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = random_documents(2) + [(500, "It's 12 o'clock <|endoftext|> now   \n\n  ok 　é" * 9, "", 0, 0)]
    df = spark.createDataFrame(docs, SCHEMA)
    got = defaultdict(dict)
    for r in token_pieces(df.where("doc_id is not null"), max_tokens=16).collect():
        assert r.length * 4 == len(r.ids)
        got[r.doc_id][r.piece] = (r.start, np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, text, *_ in docs:
        if doc_id is None:
            continue
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [got[doc_id][k] for k in range(len(got[doc_id]))]
        assert [i for _, p in pieces for i in p] == ids
        assert [s for s, _ in pieces] == [sum(len(p) for _, p in pieces[:k]) for k in range(len(pieces))]
        assert all(len(p) == 16 for _, p in pieces[1:]) and len(pieces) == -(-len(ids) // 16)
    assert token_pieces(df.limit(0)).count() == 0
    assert zlib.crc32(np.array([0], "<u4").tobytes()) == 558161692


def test_millions_of_spaces(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 2_000_000 + "b"
    rows = token_pieces(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string"), max_tokens=1 << 30).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in ((1, text), (2, "a b"))}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want
