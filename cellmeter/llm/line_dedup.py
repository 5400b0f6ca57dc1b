"""Passages that repeat across documents, removed by lines.

Every three consecutive lines with text form a window. A window found before,
in a document with a smaller doc_id or further up in the same one, is a
repetition, and its lines go. Windows overlap, so a repeated passage of any
length from three lines goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.pieces import parts
from cellmeter.llm.storage import stored
from cellmeter.llm.worker_memory import release, trim

WINDOW = "doc_id long, version long, high long, low long, first int, own_first int, last int, again boolean"


def line_windows(text: str | None, lines: int = 3) -> tuple[bytes, list[tuple[int, int, int, bool]]]:
    """The windows' 128-bit hashes and, for each, (first line, own first line, last line, seen further up).

    Lines compare without the white space around them; blank ones belong to no
    window. The own first line leaves out what an equal window further up
    covers, so that a line repeated many times in a row does not vanish.
    """
    found = [(i, s) for i, line in enumerate((text or "").split("\n")) if (s := line.strip())]
    hashes, places, before = [], [], {}
    for k in range(len(found) - lines + 1):
        digest = xxhash.xxh3_128_digest("\n".join([s for _, s in found[k : k + lines]]).encode("utf-8", "replace"))
        first, last = found[k][0], found[k + lines - 1][0]
        upper = before.setdefault(digest, last)
        hashes.append(digest)
        places.append((first, max(first, upper + 1) if upper != last else first, last, upper != last))
    return b"".join(hashes), places


def _windows(docs: DataFrame, lines: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for some in parts(batch, batch["text"]):
                hashes, places, sizes = [], [], []
                for text in some["text"].to_pylist():
                    digests, own = line_windows(text, lines)
                    hashes.append(digests)
                    places += own
                    sizes.append(len(own))
                row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
                columns = [some["doc_id"].take(row), some["version"].take(row), pa.array(high), pa.array(low)]
                first, own_first, last, again = zip(*places) if places else ((),) * 4
                columns += [pa.array(c, pa.int32()) for c in (first, own_first, last)] + [pa.array(again, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WINDOW.split(", ")])
        trim()

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(cut, WINDOW)


def _without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    """The texts without the lines in `cuts`, and how many lines that were."""
    out = []
    for text, spans in zip(texts, cuts):
        if text is None:
            out.append((None, 0))
            continue
        lines, kept, at = text.split("\n"), [], 0
        for first, last in sorted((s["first"], s["last"]) for s in spans):
            kept += lines[at:first]
            at = max(at, last + 1)
        kept += lines[at:]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "removed_lines"])


def remove_repeated_lines(docs: DataFrame, lines: int = 3) -> DataFrame:
    """`docs` (doc_id, text, ...) with repeated passages taken out of `text`.

    All rows and columns stay; `removed_lines` is added, or replaced if it is
    there. Null texts stay null, texts of fewer than three lines with text stay
    as they are, and a text may become empty. Rows that share a doc_id count as
    the same document, so none of them is a repetition of the other; rows
    without doc_id count as the last ones.
    """
    windows = stored(_windows(docs, lines), "line-windows")
    known = windows.groupBy("high", "low").agg(F.min("doc_id").alias("origin"), F.count("*").alias("n")).where("n > 1")
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("origin"))
    cuts = (
        windows.join(known, ["high", "low"])
        .where(elsewhere | F.col("again"))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_of"))
        .agg(F.collect_set(F.struct(F.when(elsewhere, F.col("first")).otherwise(F.col("own_first")).alias("first"), "last")).alias("_cuts"))
    )
    docs = docs.drop("removed_lines")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    own = docs.select(row, "doc_id", F.xxhash64("text").alias("_version"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_version") == F.col("_of"))
    met = own.join(cuts, same, "left")
    without = F.pandas_udf(_without, "text string, removed_lines int")
    # Only texts with something to remove go through Python.
    met = met.withColumn("_new", without(F.when(F.col("_cuts").isNotNull(), F.col("_row.text")), F.col("_cuts")))
    text = F.when(F.col("_cuts").isNull(), F.col("_row.text")).otherwise(F.col("_new.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns]
    return met.select(*columns, F.col("_new.removed_lines").alias("removed_lines"))
