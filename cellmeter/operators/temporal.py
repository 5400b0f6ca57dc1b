"""As-of, interval and ordered-neighbour lookups that survive skewed keys.

Spark has no as-of join.  The lookups here are written as a union of the
two sides followed by window functions, but the window is never
partitioned by the entity key alone: rows are also split into fixed time
buckets, so a busy node spreads over many tasks.  A small per-bucket
summary, itself ordered by bucket, carries the last (or first) value of
earlier (or later) buckets into buckets that do not contain one.  The
result is exact for any gap length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_S = 3600


def _bucket(t: Column, bucket_s: int) -> Column:
    return F.floor(t / F.lit(float(bucket_s))).cast("bigint")


def bracket(
    runs: DataFrame,
    samples: DataFrame,
    *,
    run_keys: list[str],
    sample_keys: list[str],
    start: str = "start_ts",
    end: str = "end_ts",
    ts: str = "ts",
    payload: list[str],
    run_id: str = "name",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """For each run ``[start, end]``, the nearest samples around it.

    Adds three struct columns (``ts`` plus `payload` fields, or NULL):

    - ``before``: latest sample with ``ts <= start``
    - ``within``: earliest sample with ``start <= ts <= end``
    - ``after``:  earliest sample with ``ts >= end``

    Samples match runs on ``sample_keys == run_keys``; NULL keys match
    nothing.  Sample keys plus ``ts`` must be unique (as in the de-duplicated
    sample table).  All columns of `runs` are kept, so pass a narrow frame.
    """
    k = [f"_k{i}" for i in range(len(run_keys))]
    run_cols = runs.columns
    s = samples.where(F.col(ts).isNotNull())
    for c in sample_keys:
        s = s.where(F.col(c).isNotNull())
    srows = s.select(
        *[F.col(c).alias(n) for c, n in zip(sample_keys, k)],
        F.col(ts).cast("double").alias("_t"),
        F.lit(None).cast("int").alias("_role"),
        F.struct(F.col(ts).cast("double").alias("ts"), *[F.col(c) for c in payload]).alias("_s"),
    )
    rrows = runs.select(
        *[F.col(c).alias(n) for c, n in zip(run_keys, k)],
        F.struct(*[F.col(c) for c in run_cols]).alias("_run"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("role"), F.col(start).cast("double").alias("t")),
                F.struct(F.lit(1).alias("role"), F.col(end).cast("double").alias("t")),
            )
        ).alias("_e"),
    ).select(*k, "_run", F.col("_e.t").alias("_t"), F.col("_e.role").alias("_role"))
    u = srows.unionByName(rrows, allowMissingColumns=True).withColumn("_b", _bucket(F.col("_t"), bucket_s))

    part = Window.partitionBy(*k, "_b").orderBy("_t")
    back = part.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fwd = part.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    inner = (
        u.withColumn("_prev", F.last("_s", ignorenulls=True).over(back))
        .withColumn("_next", F.first("_s", ignorenulls=True).over(fwd))
        .where(F.col("_role").isNotNull())
    )

    per_bucket = u.groupBy(*k, "_b").agg(
        F.max(F.when(F.col("_role").isNull(), F.struct("_t", "_s"))).alias("_hi"),
        F.min(F.when(F.col("_role").isNull(), F.struct("_t", "_s"))).alias("_lo"),
    )
    over_b = Window.partitionBy(*k).orderBy("_b")
    carry = per_bucket.select(
        *k,
        "_b",
        F.last(F.col("_hi._s"), ignorenulls=True).over(over_b.rangeBetween(Window.unboundedPreceding, -1)).alias("_cprev"),
        F.first(F.col("_lo._s"), ignorenulls=True).over(over_b.rangeBetween(1, Window.unboundedFollowing)).alias("_cnext"),
    )
    joined = inner.join(carry, [*k, "_b"], "left")
    prev = F.coalesce("_prev", "_cprev")
    nxt = F.coalesce("_next", "_cnext")
    by_run = joined.groupBy(F.col("_run." + run_id).alias("_rid")).agg(
        F.first("_run").alias("_run"),
        F.first(F.when(F.col("_role") == 0, prev), ignorenulls=True).alias("before"),
        F.first(F.when(F.col("_role") == 0, nxt), ignorenulls=True).alias("_first_from_start"),
        F.first(F.when(F.col("_role") == 1, nxt), ignorenulls=True).alias("after"),
    )
    within = F.when(F.col("_first_from_start.ts") <= F.col("_run." + end).cast("double"), F.col("_first_from_start"))
    return by_run.select("_run.*", "before", within.alias("within"), "after")


def running_last(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    value: Column,
    out: str,
    bucket: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add `out`: the last non-NULL `value` among rows ordered before this one per `keys`.

    With `inclusive`, the row itself counts.  `order` names columns whose
    tuple is unique per key; `bucket` must be non-decreasing in `order`
    (for example a time bucket of the first order column).  Rows are
    windowed per (keys, bucket) and earlier buckets contribute through a
    per-bucket summary, so one hot key never lands in a single task.
    """
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_in", F.last("_v", ignorenulls=True).over(w))
    g = d.groupBy(*keys, "_b").agg(
        F.max(F.when(F.col("_v").isNotNull(), F.struct(*[F.col(o) for o in order], F.col("_v").alias("_v")))).alias("_m")
    )
    c = g.select(
        *[F.col(x).alias("_c_" + x) for x in keys],
        F.col("_b").alias("_c_b"),
        F.last(F.col("_m._v"), ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy("_b").rangeBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    cond = [d[x].eqNullSafe(c["_c_" + x]) for x in keys] + [d["_b"] == c["_c_b"]]
    res = d.join(c, cond, "left").withColumn(out, F.coalesce("_in", "_carry"))
    return res.drop("_b", "_v", "_in", "_carry", "_c_b", *["_c_" + x for x in keys])


def previous_row(df: DataFrame, *, keys: list[str], order: list[str], cols: list[str], out: str = "prev",
                 bucket: Column) -> DataFrame:
    """Add struct `out` holding `order` and `cols` of the preceding row per `keys` (NULL for the first)."""
    payload = F.struct(*[F.col(c) for c in dict.fromkeys(order + cols)])
    return running_last(df, keys=keys, order=order, value=payload, out=out, bucket=bucket, inclusive=False)


def nearest_in_second(left: DataFrame, right: DataFrame, *, left_keys: list[str], right_keys: list[str],
                      left_ts: str, right_ts: str, left_id: list[str]) -> DataFrame:
    """Match each left row to the right row whose time rounds to the same second, closest first.

    Rounding is half away from zero.  Ties in distance go to the smaller
    right time.  Left rows without a match are dropped.
    """
    l = left.select(*left_id, *[F.col(a).alias(f"_k{i}") for i, a in enumerate(left_keys)],
                    F.col(left_ts).alias("_lt")).withColumn("_sec", F.round("_lt").cast("bigint"))
    r = right.select(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(right_keys)],
                     F.col(right_ts).alias("ts")).where(F.col("ts").isNotNull()).withColumn(
        "_sec", F.round("ts").cast("bigint"))
    keys = [f"_k{i}" for i in range(len(left_keys))] + ["_sec"]
    m = l.join(r, keys).withColumn("diff_s", F.abs(F.col("ts") - F.col("_lt")))
    return m.groupBy(*left_id).agg(
        F.min(F.struct("diff_s", "ts")).alias("_best")
    ).select(*left_id, F.col("_best.ts").alias("ts"), F.col("_best.diff_s").alias("diff_s"))
