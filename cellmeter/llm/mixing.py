"""Training data mixed from several sources by weighted fair queueing.

Each source is a queue of its documents in shuffled order, followed by the same
again, since a source may be wanted more often than once. A document's virtual
finish time is what its queue has given by its end, divided by the source's
target. Taken in the order of these times, every source is at most one document
away from its share, at any point of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.storage import stored

#: Spark numbers sorted rows with their partition above this bit.
WITHIN = 33


def word_count(text: Column) -> Column:
    """long: words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _in_order(rows: DataFrame, order: list[str | Column], name: str, **amounts: Column) -> tuple[DataFrame, DataFrame]:
    """`rows` range-sorted, with partition and place, and for each partition the sums of `amounts` before it."""
    at = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(*order).withColumn("_at", at), name).withColumn("_part", F.shiftright("_at", WITHIN))
    sums = placed.groupBy("_part").agg(*[F.sum(v).alias(k) for k, v in amounts.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    return placed, sums.select("_part", *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"_before_{k}") for k in amounts])


def running_totals(rows: DataFrame, order: list[str | Column], name: str, **amounts: Column) -> DataFrame:
    """`rows` with new columns for the sums of `amounts` over all rows up to each, in `order`.

    Each sorted range is summed up for itself, from what lies before it, so no
    task sees more than one range.
    """
    placed, before = _in_order(rows, order, name, **amounts)
    own = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({f"_own_{k}": F.sum(v).over(own) for k, v in amounts.items()}).join(before, "_part")
    return summed.select(*rows.columns, *[(F.col(f"_before_{k}") + F.col(f"_own_{k}")).alias(k) for k in amounts])


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, copies: int = 2) -> DataFrame:
    """`sizes` (source, source_size) with `target`, and `earlier`, the sizes of the sources before.

    The sources get the weights in turn, by code point, null last, and share
    `share` times all sizes. A target stops at `copies` times its source's size,
    and the others share what is over, by weight, until none is above.
    """
    ranked = running_totals(sizes, [F.col("source").isNull(), "source"], "mix-sources", rank=F.lit(1), upto=F.col("source_size"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights)).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight), "mix-weights")
    most, level = copies * F.col("source_size"), 0.0
    while True:
        # The level only rises, so a target that has reached its most stays there.
        full = most <= F.col("weight") * level
        rest, weight = ranked.agg(share * F.sum("source_size") - F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or rest / weight <= level:
            break
        level = rest / weight
    target = F.least(most.cast("double"), F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"), (F.col("upto") - F.col("source_size")).alias("earlier"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, copies: int = 2) -> DataFrame:
    """Choose from `docs` (doc_id, text, source) `share` times their words, in which sources count by weight.

    One row per document: doc_id, source, size (its words), source_size, target
    (the words wanted of its source, see `targets`), taken (the words that the
    mix has of it: its size times the copies taken) and finish (the virtual
    times at which its copies end, for sorting the mix). Documents are taken
    whole, in the order of these times, up to the first that would exceed the
    targets' total.

    Documents are shuffled by a hash of doc_id and text, so runs agree. Null and
    empty texts have size 0 and are never taken; a null source is a source of
    its own, and repeated rows are documents of their own.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    sized = stored(sized, "mix-sizes")
    wanted = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, copies), "mix-targets")

    queued = running_totals(sized, [F.col("source").isNull(), "source", "key", "doc_id", "size"], "mix-queues", upto=F.col("size")).alias("q")
    times = [(F.col("upto") - F.col("earlier") + k * F.col("source_size")) / F.col("target") for k in range(copies)]
    finish = F.when(F.col("size") > 0, F.array(*times)).otherwise(F.array().cast("array<double>"))
    met = queued.join(wanted.alias("w"), F.col("q.source").eqNullSafe(F.col("w.source")))
    queued = stored(met.select("doc_id", "q.source", "size", "key", "source_size", "target", finish.alias("finish")), "mix-times")

    end = _first_left_out(queued, wanted.agg(F.sum("target")).first()[0] or 0.0)
    taken = F.filter("finish", lambda t: F.struct(t, "key") < end) if end is not None else F.col("finish")
    return queued.select("doc_id", "source", "size", "source_size", "target", (F.size(taken) * F.col("size")).alias("taken"), "finish")


def _first_left_out(queued: DataFrame, budget: float) -> Column | None:
    """Finish time and key of the first copy that exceeds `budget` words, if all are taken in order; None if all fit."""
    copies = queued.select("size", "key", F.explode("finish").alias("time"))
    placed, before = _in_order(copies, ["time", "key"], "mix-order", size=F.col("size"))
    budget *= 1 + 1e-12  # rounded targets must not cost a document
    last = before.where(F.col("_before_size") <= budget).orderBy(F.desc("_part")).first()
    if last is None:
        return None
    upto = F.sum("size").over(Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)) + last["_before_size"]
    over = placed.where(F.col("_part") == last["_part"]).withColumn("upto", upto).where(F.col("upto") > budget)
    found = over.orderBy("_at").first()
    return None if found is None else F.struct(F.lit(found["time"]), F.lit(found["key"]))
