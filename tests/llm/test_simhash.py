from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tableprep.llm.simhash import drop_near_duplicates, fingerprint_components, near_duplicates
from tests.llm.made_texts import SCHEMA, random_documents


def plain_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=3):
    """The smallest reachable index of each fingerprint, by comparing all with all."""
    names = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= distance and names[i] != names[j]:
                    names[i] = names[j] = min(names[i], names[j])
                    changed = True
    return names


def test_fingerprints_and_components(spark):
    docs = random_documents(8)
    got = near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert len(got) == len(docs)
    by_id = {r.doc_id: r for r in got}
    known = sorted((d for d in docs if d[0] is not None), key=lambda d: d[0])
    prints = [plain_fingerprint(d[1]) for d in known]
    assert [by_id[d[0]].fingerprint % 2**64 for d in known] == prints
    assert [by_id[d[0]].component for d in known] == [known[i][0] for i in plain_components(prints)]


@pytest.mark.parametrize("distance", [3, 2, 5])
def test_links_miss_no_pair(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:60]:  # chains of fingerprints that each differ from the last in a few bits
        for _ in range(5):
            for b in rng.sample(range(64), rng.randrange(1, distance + 3)):
                p ^= 1 << b
            prints.append(p)
    prints = sorted(set(prints), key=lambda p: np.array([p], np.uint64).view(np.int64)[0])
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.fingerprint: r.component for r in fingerprint_components(df, distance).collect()}
    assert [got[p] for p in signed] == [signed[i] for i in plain_components(prints, distance)]


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = [(5, text), (2, text + " more"), (2, text + " more"), (9, "something else entirely here"), (None, text), (None, None), (4, "")]
    df = spark.createDataFrame([(*d, "own", 1, 2) for d in docs], SCHEMA)
    out = drop_near_duplicates(df)
    assert out.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(2, text + " more"), (4, ""), (9, "something else entirely here")]
    assert drop_near_duplicates(df.limit(0)).count() == 0
    assert near_duplicates(df.limit(0)).count() == 0
