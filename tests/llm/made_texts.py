"""Documents made up for the tests: small vocabularies, so that passages repeat by chance and by copy."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row_id string, fingerprint int, length int"


def random_documents(seed: int, n: int = 40, words: int = 60, vocabulary: int = 12) -> list[tuple]:
    """(doc_id, text, and columns whose names the operators use themselves)."""
    rng = random.Random(seed)
    names = ["a", "bé", "ccc", "Dd", "漢字", "e,", "ff", "g", "hh", "i.", "jjj", "K"][:vocabulary]
    texts: list[str | None] = []
    for _ in range(n):
        text = "".join(rng.choice(names) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(rng.randrange(words)))
        if texts and rng.random() < 0.5:  # a passage of an earlier document
            other = rng.choice(texts)
            a = rng.randrange(len(other) + 1)
            text = text[: rng.randrange(len(text) + 1)] + other[a : a + rng.randrange(300)] + text[-5:]
        texts.append(text)
    texts += [None, "", " \n ", texts[3], texts[3], "aaaa" * 60, "a b " * 80, "x\x00y" * 50]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, "own", i, 7) for i, t in zip(ids, texts, strict=True)]
    return [*rows, (None, texts[4], None, None, None), (None, None, None, None, None)]
