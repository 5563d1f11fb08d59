from __future__ import annotations

import random

import numpy as np
import pytest

from tableprep.llm.token_files import scan_token_files


def test_documents_are_stitched_across_blocks(spark, tmp_path):
    rng = random.Random(3)
    files = {"none": [], "one": [9], "ends": [0, 0, 0], "open": [5] * 50, "late": [5] * 40 + [0, 7]}
    files |= {f"r{k}": [rng.choice([0, 1, 2, 3, 4, 5, 60000]) for _ in range(rng.randrange(1, 200))] for k in range(12)}
    want = set()
    for name, tokens in files.items():
        np.array(tokens, dtype="<u2").tofile(tmp_path / name)
        start = document = 0
        for at, token in enumerate([*tokens, None]):
            if token == 0 or (token is None and start < at):
                want.add((name, document, start, at - start, token == 0))
                start, document = at + 1, document + 1
    paths = [(str(tmp_path / n), "own") for n in files] + [(None, ""), (str(tmp_path / "one"), "")]
    table = spark.createDataFrame(paths, "path string, block string")
    for size in (1, 7, 1000):
        got = scan_token_files(table, 0, block_tokens=size).collect()
        assert {(r.path.split("/")[-1], *r[1:]) for r in got} == want and len(got) == len(want)
    assert scan_token_files(table.limit(0), 0).count() == 0


def test_half_a_token_is_an_error(spark, tmp_path):
    (tmp_path / "odd").write_bytes(b"abc")
    with pytest.raises(Exception, match="inside a token"):
        scan_token_files(spark.createDataFrame([(str(tmp_path / "odd"),)], "path string"), 0)
