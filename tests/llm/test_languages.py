from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from tableprep.llm.languages import VOCABULARY, Lattice, LanguageModel, identify_language, learn_languages, load_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def segmentations(data, pieces):
    """Every way to cut ``data`` into ``pieces``, as lists of their numbers."""
    if not data:
        yield []
    for n in range(1, len(data) + 1):
        if data[:n] in pieces:
            for rest in segmentations(data[n:], pieces):
                yield [pieces[data[:n]], *rest]


def test_sums_equal_those_over_all_listed_segmentations(vocabulary):
    import base64

    with open(vocabulary, "rb") as f:
        numbers = {base64.b64decode(line.split()[0]): i for i, line in enumerate(f)}
    weights = np.log(np.random.default_rng(1).dirichlet(np.full(len(numbers), 0.3), size=2) + 1e-12)
    words = ["the", "où", "straße", "漢字", "a", "ñandú"]
    lattice = Lattice(words, vocabulary)
    expected = np.zeros(len(numbers))
    for i, word in enumerate(words):
        ways = list(segmentations(f" {word}".encode(), numbers))
        sums = [math.log(sum(math.exp(sum(row[p] for p in way)) for way in ways)) for row in weights]
        assert np.allclose(lattice.word_scores(weights)[i], sums)
        for way in ways:
            for p in way:
                expected[p] += (i + 1) * math.exp(sum(weights[0][q] for q in way) - sums[0])
    assert np.allclose(lattice.expected_counts(weights[0], np.arange(1, 7)), expected)


def made_up_texts(seed, n, words):
    """Texts of four languages made up for the test; they share letters, not syllables."""
    rng = random.Random(seed)
    syllables = {"aa": "ta ri mo en lu shi ke", "bb": "tar im on ne ul ish ek", "cc": "та ри мо ён лу ши ке", "dd": "ат ир ом нё ул иш эк"}
    word = lambda some: "".join(rng.choice(some) for _ in range(rng.randrange(1, 5))).capitalize()
    return [(lang, " ".join(word(syllables[lang].split()) for _ in range(words)) + ". 12!") for lang in syllables for _ in range(n)]


def test_unseen_texts_are_recognised(spark, vocabulary):
    odd = [(None, "no label here"), ("aa", None), ("bb", ""), ("", "") ]
    model = learn_languages(spark.createDataFrame([*made_up_texts(1, 40, 50), *odd[:3]], "lang string, text string"), vocabulary=vocabulary)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    unseen = made_up_texts(2, 50, 6)
    df = spark.createDataFrame([*unseen, (None, None), (None, " 12 ³ _ "), (None, "漢" * 5000)], "truth string, text string").repartition(3)
    rows = df.select("truth", "text", identify_language("text", model).alias("found")).collect()
    judged = [r for r in rows if r.truth]
    assert sum(r.truth == r.found.language for r in judged) >= 0.98 * len(unseen)
    assert all(0.25 < r.found.probability <= 1 for r in judged)
    und = {r.text for r in rows if r.found.language == "und"}
    assert und == {None, " 12 ³ _ "} and all(r.found.probability == 0 for r in rows if r.text in und)
    assert df.limit(0).select(identify_language("text", model)).count() == 0


def test_bounded_sample_and_no_labels(spark, vocabulary):
    texts = spark.createDataFrame([(i, *t) for i, t in enumerate(made_up_texts(3, 300, 10))], "piece int, lang string, text string")
    model = learn_languages(texts, max_documents=60, vocabulary=vocabulary)
    found = texts.select("lang", identify_language("text", model)["language"].alias("found"))
    assert found.where("lang = found").count() > 0.95 * texts.count()
    with pytest.raises(ValueError, match="different values"):
        learn_languages(texts, max_languages=3, vocabulary=vocabulary)
    none = learn_languages(texts.limit(0), vocabulary=vocabulary)
    assert isinstance(none, LanguageModel) and none.languages == []
    assert {r[0] for r in texts.select(identify_language("text", none)["language"]).collect()} == {"und"}
    assert len(load_pieces(vocabulary)[1]) == none.pieces.shape[1]
