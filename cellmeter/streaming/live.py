"""One table of telemetry samples from two streams: the message bus and uploaded logs.

A sample usually comes twice: at once over the bus, and hours later in a log
file. The first to arrive counts, and is stored whole. Each batch writes those
samples that arrived before what is stored of them, so the streams may be cut
into batches in any way, and no state is held between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import telemetry as tel
from cellmeter.operators.fleet import day_of
from cellmeter.streaming.common import read_before, run_available, write_batch

ARRIVAL = ["arrived", "origin", "msg_id", "log_file", "line_no"]
COLUMNS = [*tel.SAMPLE_COLUMNS, "day", *ARRIVAL]


def candidates(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Whole samples of bus messages and log lines, batch or stream, with their order of arrival."""
    bus = tel.bus_candidates(messages).select(
        *tel.SAMPLE_COLUMNS, F.col("received_at").alias("arrived"), F.lit("bus").alias("origin"), "msg_id",
        F.lit(None).cast("string").alias("log_file"), F.lit(None).cast("int").alias("line_no"),
    )
    logged = tel.sample_candidates(lines).select(
        *tel.SAMPLE_COLUMNS, F.col("uploaded_at").alias("arrived"), F.lit("log").alias("origin"), F.lit(None).cast("long").alias("msg_id"), "log_file", "line_no",
    )
    return bus.unionByName(logged)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the samples of a batch of `candidates` that nothing stored has come before."""
    first = tel.first_per_key(batch.withColumn("day", day_of(F.col("ts"))), tel.SAMPLE_KEY, ARRIVAL, COLUMNS).persist()
    before = read_before(spark, f"{out}/live_samples", batch_id)
    new = first
    if before is not None:
        days = [r["day"] for r in first.select("day").distinct().collect()]
        arrived = F.struct(*ARRIVAL)
        known = before.where(F.col("day").isin(days)).groupBy(*[F.col(k).alias(f"_{k}") for k in tel.SAMPLE_KEY]).agg(F.min(arrived).alias("_known"))
        same = F.lit(True)
        for k in tel.SAMPLE_KEY:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        new = first.join(known, same & (F.col("_known") <= arrived), "left_anti")
    write_batch(new, f"{out}/live_samples", batch_id, ["day"])
    first.unpersist()


def start_live_telemetry(messages: DataFrame, lines: DataFrame, out: str, checkpoint: str):
    """Store what has arrived on both streams since the last run, and return the finished query."""
    spark = messages.sparkSession
    found = candidates(messages, lines).writeStream.foreachBatch(lambda batch, batch_id: process_batch(spark, batch, batch_id, out))
    return run_available(found, checkpoint, "live_telemetry")


def live_samples(spark: SparkSession, out: str) -> DataFrame:
    """One whole sample for each node, interface and time: the first that arrived."""
    return tel.first_per_key(spark.read.parquet(f"{out}/live_samples"), tel.SAMPLE_KEY, ARRIVAL, [*tel.SAMPLE_COLUMNS, *ARRIVAL])
