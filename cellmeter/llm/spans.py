"""Spans of interest in texts: certain ones, and candidates that a model judges.

A span is a struct of start, end (code points, end exclusive), kind and
pattern. Certain spans have no pattern. A candidate's pattern sums up all that
a model may know of it. There are a bounded number of patterns, so a model is
fitted to their counts over all documents, and its verdict is a list of the
patterns to accept.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.pieces import parts
from cellmeter.llm.storage import stored
from cellmeter.llm.worker_memory import release, trim

SPANS = "array<struct<start: int, end: int, kind: string, pattern: string>>"
SPAN_LIST = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("pattern", pa.string())]))
Span = tuple[int, int, str, str | None]


class Covered:
    """Tells what overlaps any of some spans, by binary search."""

    def __init__(self, spans: list[Span]):
        ordered = sorted((s[0], s[1]) for s in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by the kind's place in `kinds`; other kinds follow by name."""
    rank = {k: i for i, k in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[0], rank.get(s[2], len(rank)), s[2], s[1]))


def span_table(docs: DataFrame, find: Callable[[str], list[Span]], name: str) -> DataFrame:
    """(doc_id, spans): what `find` finds in each text; nothing in null texts."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        for batch in batches:
            found = [pa.array([find(t) if t else [] for t in some.to_pylist()], SPAN_LIST) for some in parts(batch, batch)]
            yield pa.concat_arrays(found)
        trim()

    return stored(docs.select("doc_id", spans("text").alias("spans")), name)


def pattern_counts(table: DataFrame) -> dict[str, int]:
    """How many candidates of each pattern the documents hold."""
    found = table.select(F.explode("spans").alias("s")).where("s.pattern is not null")
    return {r["pattern"]: r["count"] for r in found.groupBy("s.pattern").count().collect()}


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def report(table: DataFrame, kinds: tuple[str, ...], accepted: list[str]) -> DataFrame:
    """doc_id, the number of certain spans of each kind, their digest, and all spans with the accepted candidates."""
    certain = F.filter("spans", lambda s: s.pattern.isNull())
    kept = F.filter("spans", lambda s: s.pattern.isNull() | s.pattern.isin(accepted))

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return table.select("doc_id", *map(count, kinds), F.sha2(described(certain), 256).alias("base_sha256"), described(kept).alias("spans"))
