"""Identify the language of texts by unigrams over the pieces of a public vocabulary.

Each language gives every piece of a fixed byte-pair vocabulary a probability. A word can be
cut into pieces in many ways, and the one a tokenizer would choose suits no language in
particular. So the probability of a word is the sum over all ways to cut it, which a forward
pass over its bytes finds without listing them. Training is the same sum taken from both
ends: it tells how often each piece is expected in a language's words, and those expected
counts are the next probabilities.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.session import materialize

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"

#: A word is a letter and all letters and marks after it, up to this many; longer ones are cut.
LONGEST_WORD = 200
#: Words whose pieces are looked up together, and words remembered between batches, both for
#: a single language: with more languages there are fewer words, so that memory stays the same.
WORDS = 80_000
REMEMBERED = 3_000_000
#: Characters of text that are scored together.
BLOCK = 1_000_000


class LanguageModel(NamedTuple):
    """``pieces``: log probability of each piece of the vocabulary file, one row per language."""

    languages: list[str]
    prior: np.ndarray
    pieces: np.ndarray
    vocabulary: str


@cache
def _word_pattern():
    import regex

    return regex.compile(rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{LONGEST_WORD - 1}}}")


def words_of(text: str | None) -> list[str]:
    return _word_pattern().findall((text or "").lower())


class Lattice:
    """All pieces inside some words, and sums over all ways to join them up again."""

    def __init__(self, words: list[str], vocabulary: str):
        automaton, sizes = load_pieces(vocabulary)
        # Pieces can start with the space before a word. No piece holds a line break.
        texts = [f" {w}".encode().decode("latin-1") for w in words]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate(([0], ends[:-1])).astype(np.int64)
        self.last = ends - 1
        found = np.array([x for match in automaton.iter("\n".join(texts)) for x in match], dtype=np.int64).reshape(-1, 2)
        self.end, self.piece = found[:, 0] + 1, found[:, 1]
        self.start = self.end - sizes[self.piece]
        self.places = int(ends[-1])
        word = np.searchsorted(ends, self.end, side="right")
        self.word = word
        self.after, self.size = self.end - self.first[word], self.end - self.start

    def _sums(self, pieces: np.ndarray, begin: np.ndarray, source: np.ndarray, target: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Log sums at each place and for each row of ``pieces``, from ``begin`` along all pieces.

        Pieces of one size at one distance from ``begin`` never end at the same place, so
        each such set is added at once.
        """
        total = np.full((self.places, len(pieces)), -np.inf)
        total[begin] = 0
        key = step * (self.size.max(initial=0) + 1) + self.size
        order = np.argsort(key, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            total[target[at]] = np.logaddexp(total[target[at]], total[source[at]] + pieces[:, self.piece[at]].T)
        return total

    def forward(self, pieces: np.ndarray) -> np.ndarray:
        return self._sums(pieces, self.first, self.start, self.end, self.after)

    def word_scores(self, pieces: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language."""
        return self.forward(pieces)[self.last]

    def expected_counts(self, pieces: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often one language uses each piece, if its words occur ``counts`` times."""
        ahead = self.forward(pieces[None])[:, 0]
        to_end = self.last[self.word] - self.start
        behind = self._sums(pieces[None], self.last, self.end, self.start, to_end)[:, 0]
        share = np.exp(ahead[self.start] + pieces[self.piece] + behind[self.end] - ahead[self.last][self.word])
        return np.bincount(self.piece, weights=share * counts[self.word], minlength=len(pieces))


@cache
def load_pieces(vocabulary: str):
    """An automaton that finds all pieces of a rank file in a text, and the size of each piece."""
    from ahocorasick import STORE_INTS, Automaton

    with open(vocabulary, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f]
    automaton = Automaton(STORE_INTS)
    for i, piece in enumerate(pieces):
        if b"\n" not in piece:
            automaton.add_word(piece.decode("latin-1"), i)
    automaton.make_automaton()
    return automaton, np.array([len(p) for p in pieces], dtype=np.int64)


def _word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for a table of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found.update((lang, w) for w in words_of(text.as_py()))
            lang, word = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected_pieces(words: DataFrame, model: LanguageModel) -> DataFrame:
    """(lang, piece, n): how often each language's ``words`` are expected to use each piece."""

    def expect(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pieces = model.pieces[model.languages.index(key[0])]
        total = np.zeros(len(pieces))
        for a in range(0, len(group), WORDS // 4):
            part = group.iloc[a : a + WORDS // 4]
            total += Lattice(list(part["word"]), model.vocabulary).expected_counts(pieces, part["n"].to_numpy())
        used = np.flatnonzero(total)
        return pd.DataFrame({"lang": key[0], "piece": used, "n": total[used]})

    expected = words.groupBy("lang", "part").applyInPandas(expect, "lang string, piece long, n double")
    return expected.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def learn_languages(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_documents: int = 3000,
    rounds: int = 3,
    smoothing: float = 0.05,
    max_languages: int = 500,
    vocabulary: str | None = None,
) -> LanguageModel:
    """Piece probabilities of every language named in ``lang_col``.

    About ``max_documents`` rows of each language are used, chosen by a hash of the whole
    row; their words are counted once and read in every one of the ``rounds``. Rows without
    a language are left out, as are texts without letters. The model has a number for each
    language and piece; a table with over ``max_languages`` different names is refused, as
    it can't hold languages. ``vocabulary`` is a rank file that all executors can read; the
    default lies in the environment's TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    known = labelled.where(F.col(lang_col).isNotNull())
    sizes = known.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("documents")).limit(max_languages + 1)
    found = {r.lang: r.documents for r in sizes.collect()}
    if len(found) > max_languages:
        raise ValueError(f"{lang_col} has over {max_languages} different values")
    languages = sorted(found)
    documents = np.array([found[x] for x in languages], dtype=float)
    pieces = np.zeros((len(languages), len(load_pieces(vocabulary)[1])))
    model = LanguageModel(languages, np.log(documents / documents.sum()), pieces - np.log(pieces.shape[1]), vocabulary)
    if not languages:
        return model

    lot = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in labelled.columns]), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, max_documents / n)]), F.col(lang_col))
    sample = known.where(lot < share).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    words = materialize(_word_counts(sample).withColumn("part", F.pmod(F.xxhash64("word"), F.lit(16))), "words")

    for _ in range(rounds):
        counts = _expected_pieces(words, model).toPandas()
        total = np.full(pieces.shape, smoothing)
        np.add.at(total, (np.searchsorted(languages, counts["lang"]), counts["piece"].to_numpy()), counts["n"].to_numpy())
        model = model._replace(pieces=np.log(total / total.sum(axis=1, keepdims=True)))
    return model


class WordScores:
    """The log probability of words in each language; common words are scored once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        share = max(1, len(model.languages))
        self.at_once, self.limit = max(1, WORDS // share), REMEMBERED // share
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.languages)))

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > self.limit:
            self._forget()
            new = list(words)
        parts = [new[a : a + self.at_once] for a in range(0, len(new), self.at_once)]
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, *[Lattice(p, self.model.vocabulary).word_scores(self.model.pieces) for p in parts]])

    def text_scores(self, texts: list[list[str]]) -> np.ndarray:
        self._learn(set().union(*texts))
        return np.array([self.scores[[self.rows[w] for w in words]].sum(axis=0) for words in texts]) + self.model.prior


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """(language string, probability double) for each text, judged by nothing but the text.

    ``probability`` is that of the language among all known ones, with their shares in
    training as prior. Equal languages go by name. Null texts and texts without a letter are
    ``und`` with probability 0, and so is everything if the model knows no language. Each
    row is judged alone: repeated texts get equal results, and empty tables give none.
    """

    @F.pandas_udf("language string, probability double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)

        def judge(texts: list[list[str]]) -> Iterator[tuple[str, float]]:
            for words, total in zip(texts, scores.text_scores(texts) if texts else [], strict=True):
                best = int(total.argmax()) if words and len(total) else None
                yield (UNKNOWN, 0.0) if best is None else (model.languages[best], float(1 / np.exp(total - total[best]).sum()))

        for batch in batches:
            rows, texts, held = [], [], 0
            for text in batch:
                texts.append(words_of(text))
                held += len(text or "")
                if held >= BLOCK:
                    rows += judge(texts)
                    texts, held = [], 0
            rows += judge(texts)
            yield pd.DataFrame(rows, columns=["language", "probability"])

    return identify(text)
