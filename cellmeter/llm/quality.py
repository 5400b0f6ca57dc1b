"""Documents that are no running text, by rules and by an isolation forest.

Two rules reject a document outright: too few words, or too much repetition.
For the others, statistics such as the share of symbols or capitals go into an
isolation forest: trees that split at random need few splits to set an unusual
document apart. Labelled documents say what is ordinary: what lies beyond the
range of good ones weighs most, and from which score on a document is rejected
is learned from them too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.sampling import in_sample
from cellmeter.llm.storage import stored

SPACES, SYMBOLS, CAPITALS = b" \t\n\v\f\r", b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS, LETTERS = b"!?.,;:-_/\\()[]{}\"'=+~^@`", b"abcdefghijklmnopqrstuvwxyz"
#: Bytes of characters beyond ASCII, and those among them that continue a character.
BEYOND_ASCII, TAILS = bytes(range(0x80, 0x100)), bytes(range(0x80, 0xC0))
WINDOW, MULTIPLIER = 8, np.uint64(0x9E3779B97F4A7C15)
#: What the forest looks at: symbols, punctuation marks, and words equal to the one before, a word; capitals, digits, and what is no letter,
#: a character; repeated lines a line; a word's length; the share of repeated words; and distinct words, which grow slower than the text.
FEATURES = 10
#: Weight of differences within the range of good documents.
WITHIN = 0.02
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<float>"
#: A forest's trees, the documents that each is grown on, and the steps in which scores are counted.
TREES, SAMPLE, STEPS = 100, 256, 1000


def repeated_words(words: np.ndarray) -> int:
    """Words, given by their hashes, in windows of eight that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    key = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        key = (key ^ words[k : k + n]) * MULTIPLIER
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += twice
    edge[WINDOW : WINDOW + n] -= twice
    return int((np.cumsum(edge[:-1]) > 0).sum())


def rule_values(text: bytes | None) -> tuple:
    """The statistics of one UTF-8 text, in the order of STATISTICS; words are separated by ASCII white space."""
    text = text or b""

    def count(of: bytes) -> int:
        return len(text) - len(text.translate(None, of))

    words = text.split()
    hashes = np.array(list(map(hash, words)), np.int64).view(np.uint64)
    solid = len(text.translate(None, SPACES))
    characters = len(text.translate(None, TAILS)) - count(SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols, repeated = count(SYMBOLS), len(lines) - len(set(lines))
    n, size = max(len(words), 1), max(solid, 1)
    repeats = repeated_words(hashes)
    features = (
        symbols / n, count(CAPITALS) / size, count(MARKS) / n, count(b"0123456789") / size,
        (solid - count(LETTERS + CAPITALS + BEYOND_ASCII)) / size, repeated / max(len(lines), 1), (hashes[1:] == hashes[:-1]).sum() / n,
        characters / n, repeats / n, len(set(words)) / n**0.75,
    )
    return len(words), characters, symbols, repeated, repeats, list(map(float, features))


def rule_statistics(text: Column) -> Column:
    """struct of STATISTICS for `text`; a null text has no words."""

    @F.pandas_udf(STATISTICS)
    def values(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rule_values(t) for t in texts], columns=[c.split()[0] for c in STATISTICS.split(", ")])

    return values(text.cast("binary"))


@dataclass(frozen=True, eq=False)
class Ordinary:
    """The range of each statistic in good documents, and its standard deviation in all."""

    low: np.ndarray
    high: np.ndarray
    spread: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Standard deviations beyond the range, and a little for the place within it."""
        beyond = np.maximum(0, x - self.high) + np.minimum(0, x - self.low)
        return beyond / self.spread + WITHIN * x / np.where(self.high > self.low, self.high - self.low, self.spread)


def ordinary(usable: DataFrame, good: DataFrame) -> Ordinary:
    """From the `features` of all usable documents and of good ones; without those, the mean is the range.

    The fewer good documents there are, the further others may lie outside their range, so it is widened.
    """

    def each(df: DataFrame, *of) -> np.ndarray:
        row = df.agg(*[f(F.col("features")[i]) for f in of for i in range(FEATURES)]).first()
        return np.array(row, float).reshape(len(of), FEATURES)

    mean, spread = each(usable, F.avg, F.stddev_pop)
    low, high = each(good, F.min, F.max)
    low, high = np.where(np.isnan(low), mean, low), np.where(np.isnan(high), mean, high)
    more = (high - low) * 4 / np.sqrt(max(good.count(), 1))
    return Ordinary(low - more, high + more, np.where(spread > 0, spread, 1.0))


@dataclass(frozen=True, eq=False)
class Forest:
    """Trees as arrays (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    size: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """How unusual each row is, from 0 to 1; ordinary ones lie below a half."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            at = np.zeros(len(x), np.int64)
            while (inner := feature[at] >= 0).any():
                right = x[rows, feature[at]] >= split[at]
                at = np.where(inner, 2 * at + 1 + right, at)
            total += depth[at]
        return 2.0 ** (-total / len(self.feature) / max(_mean_depth(self.size), 1e-9))


def _mean_depth(n: int) -> float:
    """Mean depth at which an unsuccessful search ends in a random tree over `n` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 7) -> Forest:
    """A forest whose trees split `sample` of `rows` each at random, down to the depth of a balanced tree.

    The wider the rows differ in a column, the likelier it is split.
    """
    random = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    levels = max(int(np.ceil(np.log2(max(sample, 2)))), 1)
    nodes = 2 ** (levels + 1) - 1
    feature, split, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        todo = [(0, 0, rows[random.choice(len(rows), sample, replace=False)])]
        while todo:
            at, level, own = todo.pop()
            width = np.ptp(own, axis=0)
            if level == levels or not width.any():
                depth[t, at] = level + _mean_depth(len(own))
                continue
            f = random.choice(len(width), p=width / width.sum())
            cut = random.uniform(own[:, f].min(), own[:, f].max())
            feature[t, at], split[t, at], right = f, cut, own[:, f] >= cut
            todo += [(2 * at + 1, level + 1, own[~right]), (2 * at + 2, level + 1, own[right])]
    return Forest(feature, split, depth, sample)


def scores(features: Column, forest: Forest, usual: Ordinary) -> Column:
    """double: how unusual the statistics are."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(forest.score(usual.scaled(np.stack(rows.tolist()))) if len(rows) else [], dtype=float)

    return score(features)


def best_threshold(counts: list[tuple[int, int, int]]) -> float:
    """The score that parts good from bad with the fewest errors, from rows (step, good, bad); infinite without any."""
    best, threshold = sum(bad for _, _, bad in counts), float("inf")  # errors if all are kept
    errors = best
    for step, good, bad in sorted(counts, reverse=True):
        errors += good - bad
        if errors < best:
            best, threshold = errors, step / STEPS
    return threshold


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge the quality of `docs` (doc_id, text), calibrated on `labels` (doc_id, quality 0 or 1).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of the words
    repeated) and kept. The forest grows on up to 25,600 documents, chosen by a
    hash of doc_id. Half of the good labelled rows, chosen likewise, tell what is
    ordinary; all other labelled rows set the threshold. Null and empty texts
    fail, repeated rows are judged alike, and without labels only the rules
    reject.
    """
    table = docs.select("doc_id", rule_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    table = stored(table.withColumn("base_failed", failed), "rule-statistics")
    usable = table.where("not base_failed")
    share = min(1.0, TREES * SAMPLE / max(usable.count(), 1))
    chosen = usable.where(in_sample("doc_id", share)).orderBy("doc_id").select("features").toPandas()
    counts = F.col("n_words"), F.col("word_chars"), F.col("n_symbols"), F.col("n_dup_lines"), F.col("n_repeat_words")
    if chosen.empty:
        return table.select("doc_id", *counts, "base_failed", (~F.col("base_failed")).alias("kept"), F.lit(None).cast("double").alias("score"))
    known = usable.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    example = (F.col("quality") > 0) & (F.pmod(F.xxhash64("doc_id", F.lit("ordinary")), F.lit(2)) == 0)
    usual = ordinary(usable, known.where(example))
    forest = grow(usual.scaled(np.stack(chosen["features"].tolist())))
    score = scores(F.col("features"), forest, usual)
    scored, labelled = table.withColumn("score", score), known.where(~example).withColumn("score", score)
    step = F.floor(F.col("score") * STEPS).cast("int").alias("step")
    seen = labelled.groupBy(step).agg(F.sum((F.col("quality") > 0).cast("int")), F.sum((F.col("quality") <= 0).cast("int"))).collect()
    kept = ~F.col("base_failed") & (F.col("score") < best_threshold([tuple(r) for r in seen]))
    return scored.select("doc_id", *counts, "base_failed", kept.alias("kept"), "score")
