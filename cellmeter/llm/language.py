"""The language of a text, by the pieces of a fixed public vocabulary.

Each language has a probability for every piece. A word's probability in a
language is the sum over all ways to cut it into pieces, found by the forward
algorithm; a text's is the product over its words. The probabilities are
learned by expectation-maximisation: every way to cut a word counts by its
share of the word's probability.

Texts are read in lower case, and only runs of letters count. To learn from,
runs over 32 letters (scripts without spaces) are cut to slices of that length.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.pieces import SPACE, PieceTable, by_length, parts, text_pieces
from cellmeter.llm.storage import stored
from cellmeter.llm.worker_memory import kept, release, trim

LETTERS = re.compile(r"[^\W\d_]+")
#: Letters of a word that are looked at together; longer words are scored in steps of as many.
LONG = 32
UNDETERMINED = "und"
#: Probability of a letter that is no piece, and what every piece gets beside its counts.
UNKNOWN, SMOOTHING = 1e-7, 0.01
#: Words that a task or worker remembers before it starts afresh.
REMEMBERED = 300_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Piece probabilities (pieces, languages), the languages, and their shares of the documents."""

    vocabulary: bytes
    languages: tuple[str, ...]
    shares: np.ndarray
    pieces: np.ndarray


@lru_cache(maxsize=2)
def _table(vocabulary: bytes) -> PieceTable:
    pieces, _ = text_pieces(vocabulary)
    return PieceTable(pieces, np.arange(len(pieces)))


def words_of(text: str | None) -> list[str]:
    """Runs of letters. Fractions and raised digits belong to words for a regular expression, but are no letters."""
    found = LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    return [part for w in found for part in "".join([c if c.isalpha() else " " for c in w]).split()]


def _gains(table: PieceTable, codes: np.ndarray, pieces: np.ndarray, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids and probabilities of every span that ends in first..last-1, longest first; shape (words, end, length[, language])."""
    ids = table.ending_at(codes, first, codes.shape[1] if last is None else last)[:, :, ::-1]
    gain = np.concatenate([pieces, np.zeros_like(pieces[:1])])[ids]
    gain[:, :, -1][ids[:, :, -1] < 0] = UNKNOWN
    return ids, gain


def _forward(gain: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Sum over all ways to cut the first j letters, at index width - 1 + j of the second axis.

    `before` has the sums up to the letters before these, the last at index width - 1.
    """
    n, size, width = gain.shape[:3]
    total = np.zeros((n, width + size, *gain.shape[3:]))
    total[:, width - 1] = 1.0
    if before is not None:
        total[:, :width] = before
    for j in range(size):
        total[:, width + j] = (total[:, j : j + width] * gain[:, j]).sum(axis=1)
    return total


def _long_scores(table: PieceTable, codes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Log probability of words of any length, in steps; the sums are scaled after each, or they would vanish."""
    before, log = None, np.zeros((len(codes), pieces.shape[1]))
    for first in range(0, codes.shape[1], LONG):
        total = _forward(_gains(table, codes, pieces, first, min(first + LONG, codes.shape[1]))[1], before)
        log += np.log(total[:, -1])
        before = total[:, -table.longest :] / total[:, -1:]
    return log


def word_scores(vocabulary: bytes, pieces: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), pieces.shape[1]))
    table = _table(vocabulary)
    for which, codes in by_length([SPACE + w for w in words], table.longest * pieces.shape[1]):
        whole = codes.shape[1] <= LONG + 1  # with the space before the word
        out[which] = np.log(_forward(_gains(table, codes, pieces)[1])[:, -1]) if whole else _long_scores(table, codes, pieces)
    return out


def expected_counts(vocabulary: bytes, pieces: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece occurs in the words of one language, over all ways to cut them."""
    out = np.zeros(len(pieces) + 1)
    table = _table(vocabulary)
    for which, codes in by_length([SPACE + w for w in words], table.longest):
        ids, gain = _gains(table, codes, pieces)
        forward = _forward(gain)
        n, size, width = gain.shape
        backward = np.zeros((n, width + size))
        backward[:, -1] = counts[which] / forward[:, -1]
        for j in range(size - 1, -1, -1):
            share = gain[:, j] * backward[:, [width + j]]
            backward[:, j : j + width] += share
            out += np.bincount(ids[:, j].ravel() % len(out), (share * forward[:, j : j + width]).ravel(), len(out))
    return out[:-1]


def _word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over the documents of `docs` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for part in parts(batch, batch["text"]):
                for text, lang in zip(part["text"].to_pylist(), part["lang"].to_pylist()):
                    seen[lang].update([w[a : a + LONG] for w in words_of(text) for a in range(0, len(w), LONG)])
                if sum(map(len, seen.values())) > REMEMBERED:
                    yield from rows(seen)
                    seen.clear()
        yield from rows(seen)
        seen.clear()
        trim()

    def rows(seen: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    counts = docs.select("text", "lang").mapInArrow(count, "lang string, word string, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, vocabulary: bytes, rounds: int = 2) -> LanguageModel:
    """Learn from the `text` and `lang` of all `docs`.

    Rows without text or language are left out. Words are counted once, so each
    round works on distinct words only. Without any usable row the model knows
    no language.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    pieces, _ = text_pieces(vocabulary)
    zipf = 1 / (np.arange(len(pieces)) + 10.0)
    model = np.repeat((zipf / zipf.sum())[:, None], len(languages), axis=1)
    if languages:
        words = stored(_word_counts(labelled), "language-words")
    for _ in range(rounds if languages else 0):
        counts = np.full(model.shape, SMOOTHING)
        for lang, piece, n in _expected(words, vocabulary, languages, model).toPandas().itertuples(index=False):
            counts[piece, languages.index(lang)] += n
        model = counts / counts.sum(axis=0)
    total = sum(sizes.values())
    return LanguageModel(vocabulary, languages, np.array([sizes[k] / total for k in languages]), model)


def _expected(words: DataFrame, vocabulary: bytes, languages: tuple[str, ...], model: np.ndarray) -> DataFrame:
    """(lang, piece, n): one row for each language and piece at most."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        total = np.zeros(model.shape)
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                k = languages.index(lang)
                total[:, k] += expected_counts(vocabulary, model[:, k], own["word"].tolist(), own["n"].to_numpy(float))
        piece, k = np.nonzero(total)
        yield pd.DataFrame({"lang": [languages[i] for i in k], "piece": piece, "n": total[piece, k]})

    # The table is small in bytes, so Spark would read it by very few tasks.
    spread = words.repartition(2 * words.sparkSession.sparkContext.defaultParallelism, "word")
    return spread.mapInPandas(expect, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class _Scorer:
    """Scores texts, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.row, self.score = model, {}, np.zeros((0, len(model.languages)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float | None]]:
        model = self.model
        split = [words_of(t) if model.languages else [] for t in texts]
        if len(self.row) > REMEMBERED:
            self.row, self.score = {}, self.score[:0]
        new = list({w for words in split for w in words if w not in self.row})
        self.score = np.concatenate([self.score, word_scores(model.vocabulary, model.pieces, new)])
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        out, row = [], self.row
        for words in split:
            if not words:
                out.append((UNDETERMINED, 0.0, None))
                continue
            at = np.fromiter(map(row.__getitem__, words), np.int64, len(words))
            chance = self.score[at].sum(axis=0)
            total = chance + np.log(model.shares)
            best = int(total.argmax())
            out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum()), float(chance[best] / sum(map(len, words)))))
        return out


def predict(text: Column, model: LanguageModel, with_fit: bool = False) -> Column:
    """struct<lang: string, score: double>: the likeliest language and its probability among those learned.

    ``und`` with score 0 if the text is null or has no letter, or if nothing was learned.
    `with_fit` adds fit: double, the text's log probability per letter in that
    language, which tells whether it is written in it at all.
    """
    key = hashlib.sha256(model.pieces.tobytes() + model.vocabulary + repr((model.languages, model.shares.tolist())).encode()).digest()
    names = ["lang", "score", "fit"][: 2 + with_fit]

    @F.arrow_udf("lang string, score double" + ", fit double" * with_fit)
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = kept(("language", key), lambda: _Scorer(model))
        for batch in batches:
            for texts in parts(batch, batch):
                lang, score, fit = zip(*scorer.predict(texts.to_pylist())) if len(texts) else ((), (), ())
                columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(fit, pa.float64())]
                yield pa.StructArray.from_arrays(columns[: len(names)], names)
        trim()

    # A filter on the result would otherwise run the function a second time.
    return best.asNondeterministic()(text)


def least_fit(found: DataFrame) -> dict[str, float]:
    """For each language, the `fit` below which a text is not written in it.

    `found` has the `lang` of all labelled documents and what `predict` gives for
    them with its fit, as `found`. The limit is three times as far below their
    median as all but a thousandth of them lie. So a few wrong labels do no
    harm, and there is room for documents that weren't learned from, whose words
    fit less well.
    """
    right = found.where("found.lang = lang")
    ends = right.groupBy("lang").agg(F.percentile_approx("found.fit", [0.001, 0.5], 100_000).alias("ends")).collect()
    return {r["lang"]: 3 * r["ends"][0] - 2 * r["ends"][1] for r in ends}
