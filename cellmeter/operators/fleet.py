"""Per-node views of the telemetry: interfaces, addresses, segments, gaps and state periods.

All of these reduce a node's samples with aggregations that combine
map-side.  The ordered ones (gaps, state periods) use the bucketed
neighbour lookups of :mod:`cellmeter.operators.temporal`, so one busy node
never ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.operators.telemetry import STATE_COLUMNS
from cellmeter.operators.temporal import DEFAULT_BUCKET_S, previous_row, running_last

# Container-side interface names and SIM networks (MCC+MNC) a node may use.
DEFAULT_INTERFACES = ["op0", "op1", "op2"]
DEFAULT_MCCMNCS = [99901, 99902, 99903, 99904, 99905, 99906, 99907, 99908, 99909]
# Network preference order used when ranking a node's interfaces.
DEFAULT_PREFERENCES = [99905, 99901, 99903, 99902, 99904, 99906, 99907, 99908, 99909]

SEGMENT_S = 12 * 3600
STALE_GAP_S = 600
STATE_GAP_S = 300


def _latest(payload: Column) -> Column:
    """The payload of the sample with the greatest ts, ties to the smaller interface_name."""
    return F.min_by(payload, F.struct((-F.col("ts")).alias("neg_ts"), F.col("interface_name")))


def interface_topology(samples: DataFrame, interfaces=None, mccmncs=None, t1=None, t2=None) -> DataFrame:
    """Latest sample per (node, container-side interface) among allowed interfaces and networks."""
    interfaces = DEFAULT_INTERFACES if interfaces is None else interfaces
    mccmncs = DEFAULT_MCCMNCS if mccmncs is None else mccmncs
    s = samples.where(F.col("internal_interface").isin(*interfaces) & F.col("imsi_mccmnc").isin(*mccmncs))
    if t1 is not None:
        s = s.where(F.col("ts") >= F.lit(float(t1)))
    if t2 is not None:
        s = s.where(F.col("ts") <= F.lit(float(t2)))
    payload = F.struct("interface_name", "imsi_mccmnc", "operator", "ip_address", "ts")
    return s.groupBy("node_id", "internal_interface").agg(_latest(payload).alias("w")).select(
        "node_id", "internal_interface", "w.interface_name", "w.imsi_mccmnc", "w.operator", "w.ip_address", "w.ts"
    )


def preferred_modem_address(samples: DataFrame, nodes=None, operator_part: str = "oda") -> DataFrame:
    """Latest internal modem address per node among usb samples of a matching operator."""
    s = samples.where(F.col("interface_name").contains("usb") & F.col("operator").contains(operator_part))
    if nodes is not None:
        s = s.where(F.col("node_id").isin(*list(nodes)))
    return s.groupBy("node_id").agg(_latest(F.struct("internal_ip_address", "ts")).alias("w")).select(
        "node_id", "w.internal_ip_address", "w.ts"
    )


def rank_interfaces(samples: DataFrame, preferences=None) -> DataFrame:
    """Per node, the latest interface of each seen network, ranked by network preference.

    The ranking window holds one row per network of a node, so it is
    bounded by the length of the preference list.
    """
    prefs = DEFAULT_PREFERENCES if preferences is None else preferences
    s = samples.where(F.col("imsi_mccmnc").isin(*prefs))
    latest = s.groupBy("node_id", "imsi_mccmnc").agg(_latest(F.col("internal_interface")).alias("internal_interface"))
    order = F.array_position(F.array(*[F.lit(p) for p in prefs]), F.col("imsi_mccmnc"))
    w = Window.partitionBy("node_id").orderBy(order)
    return latest.select("node_id", F.row_number().over(w).cast("int").alias("rank"), "imsi_mccmnc", "internal_interface")


def segment_modem_log(samples: DataFrame, segment_s: int = SEGMENT_S) -> DataFrame:
    """Samples per node, interface and aligned event-time segment."""
    seg = (F.floor(F.col("ts") / F.lit(float(segment_s))) * segment_s).cast("bigint")
    return samples.groupBy("node_id", "interface_name", seg.alias("segment_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def day_of(epoch_s: Column) -> Column:
    """UTC date of an epoch-seconds value."""
    return F.to_date(F.timestamp_seconds(F.floor(epoch_s)))


def signal_quality_daily(samples: DataFrame) -> DataFrame:
    """Daily sample count, RSSI summary and LTE share per node, interface and operator."""
    return samples.groupBy("node_id", "interface_name", "operator", day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("rssi").alias("mean_rssi"),
        F.min("rssi").alias("min_rssi"),
        F.avg(F.when(F.col("device_mode") == 5, 1.0).otherwise(0.0)).alias("lte_share"),
    )


def stale_feeds(samples: DataFrame, as_of: float | None = None, gap_s: int = STALE_GAP_S,
                bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Periods of more than `gap_s` seconds without samples from a node.

    Closed periods come from consecutive distinct sample times; a node whose
    last sample is older than `gap_s` at `as_of` (default: the newest sample
    of all nodes) also gets an open period with a NULL end.
    """
    ts = samples.select("node_id", "ts").where(F.col("ts").isNotNull()).distinct()
    bucket = F.floor(F.col("ts") / F.lit(float(bucket_s))).cast("bigint")
    prev = previous_row(ts, keys=["node_id"], order=["ts"], cols=[], out="prev", bucket=bucket)
    closed = prev.where(F.col("ts") - F.col("prev.ts") > gap_s).select(
        "node_id", F.col("prev.ts").alias("gap_start"), F.col("ts").alias("gap_end")
    )
    last = ts.groupBy("node_id").agg(F.max("ts").alias("last_ts"))
    # The reference time is a scalar subquery: one value, planned and run by Spark.
    ref = F.lit(float(as_of)) if as_of is not None else last.select(F.max("last_ts")).scalar()
    open_ = last.where(ref - F.col("last_ts") > gap_s).select(
        "node_id", F.col("last_ts").alias("gap_start"), F.lit(None).cast("double").alias("gap_end")
    )
    return closed.unionByName(open_)


def modem_state_intervals(samples: DataFrame, gap_s: int = STATE_GAP_S, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Maximal runs of consecutive samples of one interface with one state and no long gap.

    A sample opens a new period when its state differs from the previous
    sample's (NULL equal to NULL) or it follows a gap above `gap_s`; every
    sample then takes the start time of the latest opening at or before it.
    """
    keys = ["node_id", "interface_name"]
    state = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    s = samples.select(*keys, "ts", *STATE_COLUMNS).withColumn("_state", state)
    bucket = F.floor(F.col("ts") / F.lit(float(bucket_s))).cast("bigint")
    p = previous_row(s, keys=keys, order=["ts"], cols=["_state"], out="prev", bucket=bucket)
    opens = (
        F.col("prev").isNull()
        | ~F.col("_state").eqNullSafe(F.col("prev._state"))
        | (F.col("ts") - F.col("prev.ts") > gap_s)
    )
    p = p.withColumn("_open", opens)
    r = running_last(p, keys=keys, order=["ts"], value=F.when(F.col("_open"), F.col("ts")), out="start_ts",
                     bucket=bucket, inclusive=True)
    return r.groupBy(*keys, "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.first("operator").alias("operator"),
        F.first("device_mode").alias("device_mode"),
        F.first("ip_address").alias("ip_address"),
    )
