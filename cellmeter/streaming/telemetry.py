"""Telemetry as a stream: log lines, bus messages and feed gaps, however late they arrive.

No watermark is used anywhere: a sample is never dropped for being late and
no state expires.  Duplicates are resolved against what earlier batches
stored, restricted to the days the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import telemetry as tel
from cellmeter.operators.fleet import day_of, stale_feeds
from cellmeter.streaming.common import BATCH, read_before, run_available, write_batch

ARRIVAL_ORDER = ["uploaded_at", "log_file", "line_no"]


def _days(df: DataFrame) -> list:
    """The distinct days of a micro-batch: a short list, bounded by the batch's time span."""
    return [r[0] for r in df.select("day").distinct().collect()]


def process_log_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Append the new samples of one batch of log lines; the first line to arrive wins a key."""
    cand = tel.sample_candidates(batch).withColumn("day", day_of(F.col("ts")))
    first = tel.first_per_key(cand, tel.SAMPLE_KEY, ARRIVAL_ORDER, tel.SAMPLE_COLUMNS + ["day"] + ARRIVAL_ORDER)
    first = first.persist()
    try:
        stored = read_before(spark, f"{out}/modem_samples", batch_id)
        if stored is not None:
            days = _days(first)
            first = first.join(stored.where(F.col("day").isin(days)).select(*tel.SAMPLE_KEY), tel.SAMPLE_KEY,
                               "left_anti")
        write_batch(first, f"{out}/modem_samples", batch_id, ["day"])
        write_batch(tel.telemetry_rejects(batch), f"{out}/telemetry_quarantine", batch_id)
    finally:
        first.unpersist()


def start_log_load(stream: DataFrame, out: str, checkpoint: str, name: str = "modem_log_load"):
    """Load telemetry lines from `stream` (log_file, line_no, line, uploaded_at) into ``modem_samples``."""
    spark = stream.sparkSession
    return run_available(
        stream.writeStream.foreachBatch(lambda b, i: process_log_batch(spark, b, i, out)), checkpoint, name
    )


def stored_samples(spark: SparkSession, out: str) -> DataFrame:
    """The samples stored by the telemetry stream."""
    return spark.read.parquet(f"{out}/modem_samples")


def start_bus_load(stream: DataFrame, out: str, checkpoint: str, name: str = "bus_load"):
    """Decode modem messages from the bus and keep, per sample key, the smallest message id.

    The running minimum per key is Structured Streaming state, kept without a
    watermark so late messages are never dropped; each batch writes the
    keys whose minimum changed.
    """
    spark = stream.sparkSession
    decoded = tel.decode_modem_messages(stream).where(F.col("ts").isNotNull())
    best = decoded.groupBy(*tel.SAMPLE_KEY).agg(F.min("msg_id").alias("msg_id"))

    def each(b: DataFrame, i: int) -> None:
        write_batch(b.withColumn("day", day_of(F.col("ts"))), f"{out}/bus_samples", i, ["day"])

    return run_available(best.writeStream.outputMode("update").foreachBatch(each), checkpoint, name)


def bus_samples(spark: SparkSession, out: str) -> DataFrame:
    """Samples decoded from the bus, one per key, the smallest message id winning."""
    s = spark.read.parquet(f"{out}/bus_samples")
    return s.groupBy(*tel.SAMPLE_KEY).agg(F.min("msg_id").alias("msg_id"))


def process_gap_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, gap_s: int) -> None:
    """Store the batch's sample times and recompute the closed gaps of the nodes it touched.

    Gaps are kept per node partition; a touched node also gets a marker row,
    so a node whose last gap was closed by a late sample is rewritten too.
    """
    times = tel.sample_candidates(batch).select("node_id", "ts").where(F.col("ts").isNotNull()).distinct()
    write_batch(times, f"{out}/sample_times", batch_id)
    all_times = spark.read.parquet(f"{out}/sample_times").where(F.col(BATCH) <= batch_id)
    touched = times.select("node_id").distinct()
    mine = all_times.join(touched, "node_id", "left_semi")
    gaps = stale_feeds(mine, gap_s=gap_s).where(F.col("gap_end").isNotNull())
    marker = touched.select("node_id", F.lit(None).cast("double").alias("gap_start"),
                            F.lit(None).cast("double").alias("gap_end"))
    gaps.unionByName(marker).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "node_id").parquet(f"{out}/gaps")


def start_gap_watch(stream: DataFrame, out: str, checkpoint: str, gap_s: int = 600, name: str = "gap_watch"):
    """Report closed periods without telemetry as log lines stream in, in event time."""
    spark = stream.sparkSession
    return run_available(
        stream.writeStream.foreachBatch(lambda b, i: process_gap_batch(spark, b, i, out, gap_s)), checkpoint, name
    )


def closed_gaps(spark: SparkSession, out: str) -> DataFrame:
    """The closed gaps found by the gap watch."""
    return spark.read.parquet(f"{out}/gaps").where(F.col("gap_start").isNotNull()).select(
        "node_id", "gap_start", "gap_end"
    )
