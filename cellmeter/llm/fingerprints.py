"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters, for every i, gives the hash of any
span by one subtraction. So spans compare in constant time, and where two
texts part is found by binary search. A fingerprint holds the hash of the
whole text and a sample of its short spans' hashes; two fingerprints tell how
much the texts have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRIME = np.uint64((1 << 31) - 1)
BASES = (np.uint64(1_103_515_245), np.uint64(1_977_654_935))
#: Characters in a sampled span; samples in a fingerprint (a power of two), each of four hex digits.
SPAN, SAMPLES = 8, 64
#: Ranges of doc_id, whose ends every task knows.
MOST_RANGES = 20_000
MIX, REMIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of a base modulo PRIME, as many as have been asked for."""

    def __init__(self, base: int):
        self.values = np.array([1, base % int(PRIME)], np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            top = self.values[-1] * self.values[1] % PRIME
            self.values = np.concatenate([self.values, self.values * top % PRIME])
        return self.values[:n]


POWERS = [_Powers(int(b)) for b in BASES]
INVERSE = [_Powers(pow(int(b), -1, int(PRIME))) for b in BASES]


class PrefixHashes:
    """Answers questions about the spans of one text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = []
        for powers in POWERS:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(codes * powers.first(self.size) % PRIME, out=sums[1:])
            self.sums.append(sums % PRIME)

    def spans(self, start: np.ndarray, length: int, k: int = 0) -> np.ndarray:
        """Hashes under base `k` of the spans of `length` characters from each `start`."""
        sums = self.sums[k]
        return (sums[start + length] + PRIME - sums[start]) * INVERSE[k].first(self.size + 1)[start] % PRIME

    def span(self, start: int, length: int) -> tuple[int, int]:
        """The hash of one span; equal spans have equal ones wherever they stand."""
        at = np.array([start])
        return int(self.spans(at, length, 0)[0]), int(self.spans(at, length, 1)[0])

    def common(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """How many characters from `start` on equal those of `other` from `other_start` on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """16 hex digits for the whole text, then four for each sample (0000: none)."""
        whole = self.span(0, self.size)
        length = min(SPAN, self.size)
        mixed = self.spans(slice_starts(self.size - length + 1), length) * MIX if self.size else np.zeros(0, np.uint64)
        mixed.sort()
        # The smallest hash of each of SAMPLES equal ranges.
        edges = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(65 - SAMPLES.bit_length())
        at = np.searchsorted(mixed, edges)
        there = at < np.append(at[1:], len(mixed))
        sample = np.zeros(SAMPLES, ">u2")
        sample[there] = np.maximum(mixed[at[there]] * REMIX >> np.uint64(48), 1)
        return f"{whole[0]:08x}{whole[1]:08x}{sample.tobytes().hex()}"


_STARTS = [np.arange(1 << 16)]


def slice_starts(n: int) -> np.ndarray:
    if n > len(_STARTS[0]):
        _STARTS[0] = np.arange(2 * n)
    return _STARTS[0][:n]


def likeness(one: pd.Series, other: pd.Series) -> np.ndarray:
    """Share of their spans that two texts have in common, estimated from the fingerprints; 1 for equal texts."""
    a, b = (np.array(s.tolist(), f"S{16 + 4 * SAMPLES}") for s in (one, other))
    x, y = (v.view("S4").reshape(len(v), -1)[:, 4:] for v in (a, b))
    # Samples agree as often as the spans of both are shared; from that follows the shared part of one text.
    either = ((x != b"0000") | (y != b"0000")).sum(axis=1)
    both = ((x == y) & (x != b"0000")).sum(axis=1)
    return np.where(a == b, 1.0, 2 * both / np.maximum(either + both, 1))


def fingerprint(text: Column) -> Column:
    """string: the fingerprint of `text`; a null text has that of an empty one."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([PrefixHashes(t or "").fingerprint() for t in texts], dtype=object)

    return prints(text)


def _compare(texts: pd.Series, prints: pd.Series, edited: pd.Series, next_prints: pd.Series) -> pd.DataFrame:
    found, common = [], []
    for text, new in zip(texts, edited):
        changed = PrefixHashes(new)
        found.append(changed.fingerprint())
        common.append(PrefixHashes(text).common(changed))
    own = pd.Series(found, dtype=object)
    return pd.DataFrame({"fingerprint": own, "near": likeness(prints, own), "near_next": likeness(prints, next_prints), "common_start": common})


def with_next(docs: DataFrame, columns: list[str], rows_together: int = 5000) -> DataFrame:
    """`docs` (doc_id, ...) with `next_<column>` from the next row by descending doc_id; the last row's next is the first.

    Rows are dealt into ranges of doc_id of about `rows_together`, or more if
    that made over MOST_RANGES (sorting them spills to disk then), and the first
    row of each range is lent to the range before it, so no task sees
    more than one range.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    ranges = min(docs.count() // rows_together + 1, MOST_RANGES)
    tops = docs.select(key.alias("k")).agg(F.max("k"), F.percentile_approx("k", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()
    if tops[0] is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    # The largest doc_id of each range, ascending; a range ends at a doc_id that exists.
    ends = np.unique([*(tops[1] if ranges > 1 else []), tops[0]])

    @F.pandas_udf("array<struct<range: int, lent: boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, keys.to_numpy())
        return pd.Series([[(k, False), ((k + 1) % len(ends), True)] if ends[k] == v else [(k, False)] for k, v in zip(own.tolist(), keys)], dtype=object)

    order = Window.partitionBy("_at.range").orderBy("_at.lent", key.desc(), "_tie")
    dealt = docs.withColumns({"_tie": F.xxhash64(*columns), "_at": F.explode(places(key))})
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _at.lent").drop("_at", "_tie")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint `docs` (doc_id, text) and an edited text of each, and compare them.

    The edited text has its last third (rounded down) replaced by as many
    characters from the start of the next document by descending doc_id, or by
    all of a shorter one; after the last document comes the first. Null texts
    count as empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next (how alike the fingerprint is to
    the edited text's and to the next document's, 0 to 1) and common_start, the
    characters before the edited text first differs. Rows that share a doc_id
    follow each other.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", fingerprint(F.col("text")))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    met = with_next(own, ["text", "print"]).withColumn("edited", edited)
    compare = F.pandas_udf(_compare, "fingerprint string, near double, near_next double, common_start int")
    met = met.withColumn("c", compare("text", "print", "edited", "next_print"))
    return met.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.col("print").alias("fingerprint"),
        F.col("c.fingerprint").alias("edited_fingerprint"), F.col("c.near").alias("near_edited"), F.col("c.near_next").alias("near_next"), "c.common_start",
    )
