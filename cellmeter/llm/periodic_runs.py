"""Stretches of text that repeat the same words over and over, found in a grammar of the text.

Re-Pair gives every pair of neighbours that occurs often a name of its own, and
goes on with the names. What remains is paired up in turn, until each text is
one symbol. A run lies in some smallest symbol, and so crosses the boundary
between that symbol's two halves. So it is enough to look at each symbol once,
for runs across its boundary; a symbol's other occurrences have the same ones.
Parts of a run that smaller symbols gave are merged into it.

Many texts are worked on together as one array of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.pieces import parts

#: A run has at least this many periods and words.
PERIODS, WORDS = 4, 6
#: A run has each of its pairs of neighbours this often at least, without overlap.
OFTEN = PERIODS - 1
PRIMES, BASES = (np.uint64(2**31 - 1), np.uint64(2**31 - 19)), (np.uint64(1_103_515_245), np.uint64(1_977_654_935))
RUNS = "array<struct<start: int, length: int, period: int>>"


@dataclass
class Symbols:
    """Occurrences of symbols made of two: where each begins, where its second half does, where it ends, and its name."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    name: np.ndarray


def _frequent_pairs(name: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours that occur often as a pair: where the first stands, the pair's number, and how often it occurs."""
    often = np.bincount(name)[name] >= OFTEN
    at = np.flatnonzero(often[1:] & often[:-1] & inside)
    _, pair, count = np.unique(name[at] * (int(name.max(initial=0)) + 1) + name[at + 1], return_inverse=True, return_counts=True)
    found = count[pair] >= OFTEN
    return at[found], pair[found], count[pair[found]]


def _without_overlap(at: np.ndarray, pair: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which pairs to replace: of those that overlap the most frequent, of equal ones in a row every other one."""
    rank = count * (int(pair.max(initial=0)) + 1) + pair
    touch = np.diff(at) == 1
    before, after = np.append(-1, np.where(touch, rank[:-1], -1)), np.append(np.where(touch, rank[1:], -1), -1)
    place = np.arange(len(at))
    row = np.maximum.accumulate(np.where(rank != before, place, 0))
    return (rank >= before) & (rank >= after) & ((place - row) % 2 == 0)


def grammar(words: np.ndarray, text: np.ndarray) -> Iterator[Symbols]:
    """The symbols of a grammar of each text; `words` and `text` number every word and the text that it is in."""
    # Names are a text's own, so pairs are counted for each text.
    name = np.unique(text * (int(words.max(initial=0)) + 1) + words, return_inverse=True)[1]
    start, end, frequent = np.arange(len(words)), np.arange(1, len(words) + 1), True
    while (inside := text[1:] == text[:-1]).any():
        if frequent:
            left, pair, count = _frequent_pairs(name, inside)
            taken = _without_overlap(left, pair, count)
            left, pair = left[taken], pair[taken]
            if not len(left):
                frequent = False
                continue
        else:
            place = np.arange(len(text))
            first = np.maximum.accumulate(np.where(np.append(True, ~inside), place, 0))
            left = np.flatnonzero(inside & ((place - first)[:-1] % 2 == 0))
            pair = np.arange(len(left))
        new = int(name.max()) + 1 + pair
        yield Symbols(start[left], start[left + 1], end[left + 1], new)
        name[left], end[left] = new, end[left + 1]
        rest = np.ones(len(name), bool)
        rest[left + 1] = False
        name, start, end, text = name[rest], start[rest], end[rest], text[rest]


class Matches:
    """Compares stretches of the words, by prefix hashes."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, BASES):
            powers = np.ones(len(words) + 1, np.uint64)
            known = 1
            while known < len(powers):
                more = min(known, len(powers) - known)
                powers[known : known + more] = powers[:more] * (powers[known - 1] * base % prime) % prime
                known += more
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:-1] % prime, out=sums[1:])
            self.sums.append(sums % prime)
            self.powers.append(powers)

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the `length` words from `at` equal those `shift` further on."""
        same = np.ones(len(at), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            here = (sums[at + length] + prime - sums[at]) % prime
            there = (sums[at + shift + length] + prime - sums[at + shift]) % prime
            same &= here * powers[shift] % prime == there
        return same

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from `at` on (or, with `back`, before it) equal those `shift` further on, `most` at most."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _shifts(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the numbers 1 to count[i]: the index i and the number."""
    which = np.repeat(np.arange(len(count)), count)
    return which, np.arange(1, len(which) + 1) - np.repeat(np.cumsum(count) - count, count)


def crossing_runs(match: Matches, s: Symbols) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol, as far as they lie in it: symbol index, start, end, period.

    Two periods at least lie on one side of the middle, so a run shows there as
    two equal stretches side by side, right after the middle or right before it.
    """
    words, found = match.words, [(np.zeros(0, np.int64),) * 4]
    longest = (s.end - s.start) // PERIODS
    for after in (True, False):
        side = s.end - s.middle if after else s.middle - s.start
        i, period = _shifts(np.minimum(side // 2, longest))
        # The word next to the middle, then all of them.
        probe = s.middle[i] if after else s.middle[i] - 1 - period
        hit = words[probe] == words[probe + period]
        i, period = i[hit], period[hit]
        at = s.middle[i] if after else s.middle[i] - 2 * period
        hit = match.equal(at, period, period)
        i, period, at = i[hit], period[hit], at[hit]
        while len(i):
            # The smallest period of each symbol; its multiples within the same run tell nothing new.
            first = np.append(True, i[1:] != i[:-1])
            one, p, a = i[first], period[first], at[first]
            start = a - match.reach(a, p, a - s.start[one], back=True)
            end = a + p + match.reach(a, p, s.end[one] - p - a)
            whole = end - start >= np.maximum(WORDS, PERIODS * p)
            found.append((one[whole], start[whole], end[whole], p[whole]))
            own = np.cumsum(first) - 1
            rest = ~first & ((period % p[own] != 0) | (at < start[own]) | (at + 2 * period > end[own]))
            i, period, at = i[rest], period[rest], at[rest]
    return tuple(map(np.concatenate, zip(*found)))


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole runs from their parts, each with its smallest period, by start and period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    whole: list[list[int]] = []
    for a, b, p in zip(start.tolist(), end.tolist(), period.tolist()):
        # Parts of one run share a period's length or more; two runs of one period can't.
        if whole and whole[-1][2] == p and whole[-1][1] - a >= p:
            whole[-1][1] = max(whole[-1][1], b)
        else:
            whole.append([a, b, p])
    # A run of period p has the periods 2p, 3p, ... too.
    least: dict[tuple[int, int], int] = {}
    for a, b, p in whole:
        least.setdefault((a, b), p)
    found = sorted((a, p, b) for (a, b), p in least.items())
    return tuple(np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]].T)


def runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in texts given as word numbers, by start and period."""
    match, found = Matches(words), [(np.zeros(0, np.int64),) * 3]
    for s in grammar(words, text):
        # The first occurrence of each symbol stands for all.
        _, first, which, count = np.unique(s.name, return_index=True, return_inverse=True, return_counts=True)
        one = Symbols(s.start[first], s.middle[first], s.end[first], s.name[first])
        i, start, end, period = crossing_runs(match, one)
        if len(i):
            order, begins = np.argsort(which, kind="stable"), np.cumsum(count) - count
            run, k = _shifts(count[i])
            away = s.start[order[begins[i[run]] + k - 1]] - one.start[i[run]]
            found.append((start[run] + away, end[run] + away, period[run]))
    return _merged(*map(np.concatenate, zip(*found)))


def _found(texts: list[bytes | None]) -> Iterator[tuple[int, list[dict], bytes | None]]:
    """For each text its number of words, its runs, and its words without the repetitions."""
    split = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    number = {w: i for i, w in enumerate(set().union(*split))}
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
    start, end, period = runs(words, np.repeat(np.arange(len(split)), sizes))
    begins = np.cumsum(sizes) - sizes
    edges = np.searchsorted(start, np.append(begins, sizes.sum()))
    for own, begin, a, b in zip(split, begins.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        found = [{"start": s - begin, "length": e - s, "period": p} for s, e, p in zip(start[a:b].tolist(), end[a:b].tolist(), period[a:b].tolist())]
        kept = own
        if found:
            edge = np.zeros(len(own) + 1, np.int64)
            for r in found:
                edge[r["start"] + r["period"]] += 1
                edge[r["start"] + r["length"]] -= 1
            kept = [own[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
        yield len(own), found, b" ".join(kept)


def periodic_runs(text: Column) -> Column:
    """struct<n_words, runs, collapsed>: the runs of `text`, and its words with each run cut to its first period.

    Words are separated by ASCII white space. A run is a stretch of words that
    repeats every `period` words, at least four times and over six words or
    more, as far as it goes; start counts words from 0. Runs come by start, then
    period. `collapsed` joins the remaining words by single spaces. Null and
    empty texts have no words and no runs.
    """

    @F.arrow_udf(f"n_words int, runs {RUNS}, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))
        for batch in batches:
            out = []
            for some in parts(batch, batch):
                n, found, collapsed = zip(*_found(some.to_pylist())) if len(some) else ((), (), ())
                columns = [pa.array(n, pa.int32()), pa.array(found, run), pa.array(collapsed, pa.binary()).cast(pa.string())]
                out.append(pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"]))
            yield pa.concat_arrays(out)

    return find(text.cast("binary"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How much of each of `docs` (doc_id, text) repeats itself.

    One row per document: doc_id, n_runs; start, length, period and
    exponent_milli (periods in the run, in thousandths) of its longest run, the
    first of equally long ones, null without any; and digests of all runs (one
    line ``start,length,period`` each) and of the text without repetitions.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.runs", "r.collapsed")
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = found.withColumn("best", best)
    length, period = -F.col("best.shorter").cast("long"), F.col("best.period").cast("long")
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").cast("long").alias("start"), length.alias("length"), period.alias("period"),
        F.expr("(-best.shorter * 1000L) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
