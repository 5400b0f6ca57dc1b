"""Modem-context labelling of measurements.

A timed run ``[start, end]`` is bracketed by the modem samples of its node
and interface (see :func:`cellmeter.operators.temporal.bracket`).  The run
gets the modem state only if it was fresh and unchanged:

- a sample exists before the start and after the end,
- the state of the sample before, the first sample inside (if any) and the
  sample after are equal, NULL equal to NULL,
- ``end - before.ts <= limit_s`` and ``after.ts - start <= limit_s``.

The gaps are measured to the far end of the run, and only the first sample
inside the run is compared; both are deliberate and kept.  Pings and
fetches have no times of their own and inherit the label of the accepted
traceroute to the same address in the same experiment (the donor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.catalog import EXPERIMENT_KEY
from cellmeter.operators.telemetry import STATE_COLUMNS
from cellmeter.operators.temporal import DEFAULT_BUCKET_S, bracket

LIMIT_S = 300
MIN_DONOR_GAP_S = 20
CONTEXT_COLUMNS = [
    "context_ok",
    "gap_before_s",
    "gap_after_s",
    "sample_before_ts",
    "sample_after_ts",
    "modem_ip",
    "mccmnc",
    "operator",
    "network_technology",
    "device_state",
]
INHERITED = ["operator", "network_technology", "device_state", "modem_ip", "mccmnc"]
DONOR_KEY = EXPERIMENT_KEY + ["dst_ip"]
RUN_COLUMNS = ["name", "kind", "node_id", "interface", "start_ts", "end_ts"]


def bracket_runs(runs: DataFrame, samples: DataFrame, *, interface_col: str = "interface",
                 bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Bracket runs with samples of the same node whose ``interface_name`` equals `interface_col`."""
    return bracket(
        runs,
        samples,
        run_keys=["node_id", interface_col],
        sample_keys=["node_id", "interface_name"],
        payload=STATE_COLUMNS,
        bucket_s=bucket_s,
    )


def _state(s: str) -> Column:
    return F.struct(*[F.col(f"{s}.{c}").alias(c) for c in STATE_COLUMNS])


def reason(limit_s: int = LIMIT_S) -> Column:
    """Reason for the decision on a bracketed run: missing, changed, far or ok."""
    missing = F.col("before").isNull() | F.col("after").isNull()
    changed = ~_state("before").eqNullSafe(_state("after")) | (
        F.col("within").isNotNull() & ~_state("within").eqNullSafe(_state("before"))
    )
    far = (F.col("end_ts") - F.col("before.ts") > limit_s) | (F.col("after.ts") - F.col("start_ts") > limit_s)
    return F.when(missing, "missing").when(changed, "changed").when(far, "far").otherwise("ok")


def context_check(bracketed: DataFrame, limit_s: int = LIMIT_S) -> DataFrame:
    """Add ``reason`` and ``context_ok`` (reason = 'ok') to bracketed runs."""
    return bracketed.withColumn("reason", reason(limit_s)).withColumn("context_ok", F.col("reason") == "ok")


def context_block(checked: DataFrame) -> DataFrame:
    """Fill the context columns from the bracket; all NULL unless the run is accepted."""
    ok = F.col("context_ok")
    vals = {
        "gap_before_s": (F.col("end_ts") - F.col("before.ts")).cast("int"),
        "gap_after_s": (F.col("after.ts") - F.col("start_ts")).cast("int"),
        "sample_before_ts": F.col("before.ts"),
        "sample_after_ts": F.col("after.ts"),
        "modem_ip": F.col("before.ip_address"),
        "mccmnc": F.col("before.imsi_mccmnc"),
        "operator": F.col("before.operator"),
        "network_technology": F.col("before.device_mode").cast("string"),
        "device_state": F.col("before.device_state"),
    }
    out = checked
    for c, v in vals.items():
        out = out.withColumn(c, F.when(ok, v))
    return out


def enrich(runs: DataFrame, samples: DataFrame, limit_s: int = LIMIT_S, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Bracket, decide and fill the context block of every run."""
    return context_block(context_check(bracket_runs(runs, samples, bucket_s=bucket_s), limit_s))


def enrich_bounded(runs: DataFrame, samples: DataFrame, limit_s: int = LIMIT_S, more: tuple[str, ...] = ()) -> DataFrame:
    """As `enrich`, without the reason, by one join that looks no further than a run's context may lie.

    Only samples within `limit_s` of a run's start can make it acceptable. Time
    is cut into buckets twice as long, and each sample is put into the one or
    two that hold such starts, so each run meets the samples of one bucket.
    The columns `more` of the sample before an accepted run are added to it.
    """
    columns, width = runs.columns, 2 * limit_s
    near = F.array_distinct(F.array(*[F.floor((F.col("ts") + d) / width) for d in (-limit_s, limit_s)]))
    found = samples.where("node_id is not null and interface_name is not null and ts is not null").select(
        F.col("node_id").alias("_node"), F.col("interface_name").alias("_interface"), F.explode(near).alias("_bucket"),
        F.struct(F.col("ts").cast("double").alias("ts"), *STATE_COLUMNS, *more).alias("_s"),
    )
    keyed = runs.withColumns({"_bucket": F.floor(F.col("start_ts") / width), "_run": F.struct(*columns)}).select("_run", "_bucket", "node_id", "interface", "start_ts", "end_ts").alias("r")
    ts, start, end = F.col("_s.ts"), F.col("start_ts"), F.col("end_ts")
    same = (F.col("node_id") == F.col("_node")) & (F.col("interface") == F.col("_interface")) & (F.col("r._bucket") == F.col("f._bucket"))
    met = keyed.join(found.alias("f"), same & (ts >= end - limit_s) & (ts <= start + limit_s), "left")
    bracketed = met.groupBy("_run").agg(
        F.max_by("_s", F.when(ts <= start, ts)).alias("before"),
        F.min_by("_s", F.when((ts >= start) & (ts <= end), ts)).alias("within"),
        F.min_by("_s", F.when(ts >= end, ts)).alias("after"),
    ).select("_run.*", "before", "within", "after")
    labelled = context_block(context_check(bracketed, limit_s)).drop("reason")
    return labelled.withColumns({c: F.when(F.col("context_ok"), F.col(f"before.{c}")) for c in more})


def pending(measurements: DataFrame) -> DataFrame:
    """Rows whose context flag is NULL or false: the ones still to be labelled."""
    return measurements.where(~F.col("context_ok").eqNullSafe(F.lit(True)))


def donors(enriched_traceroutes: DataFrame, min_gap_s: int = MIN_DONOR_GAP_S, more: tuple[str, ...] = ()) -> DataFrame:
    """Accepted traceroutes with ``gap_after_s >= min_gap_s``, one per (experiment, dst_ip).

    The traceroute key makes the donor unique; should two runs share it,
    the one with the smaller name is used, so every ping keeps one row.
    A donor also carries the columns `more`.
    """
    d = enriched_traceroutes.where(F.col("context_ok") & (F.col("gap_after_s") >= min_gap_s))
    payload = F.struct(*[F.col(c) for c in ["name", *CONTEXT_COLUMNS, *more]])
    return d.groupBy(*DONOR_KEY).agg(F.min_by(payload, F.col("name")).alias("donor"))


def inherit_context(measurements: DataFrame, donor_table: DataFrame) -> DataFrame:
    """Every ping or fetch with the flag and state columns of its donor, NULL without one.

    Gap and sample-time columns stay NULL: they describe the donor's run.
    """
    j = measurements.drop(*[c for c in CONTEXT_COLUMNS if c in measurements.columns]).join(
        donor_table, DONOR_KEY, "left"
    )
    has = F.col("donor").isNotNull()
    out = j.withColumn("context_ok", F.when(has, F.lit(True)))
    for c in INHERITED:
        out = out.withColumn(c, F.col("donor." + c))
    for c in ["gap_before_s", "gap_after_s"]:
        out = out.withColumn(c, F.lit(None).cast("int"))
    for c in ["sample_before_ts", "sample_after_ts"]:
        out = out.withColumn(c, F.lit(None).cast("double"))
    return out.withColumn("donor_name", F.col("donor.name")).drop("donor")


def synced(measurements: DataFrame, donor_table: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Only the pings or fetches that have a donor, with all context columns and `more` copied from it."""
    j = measurements.drop(*[c for c in CONTEXT_COLUMNS if c in measurements.columns]).join(donor_table, DONOR_KEY)
    out = j
    for c in [*CONTEXT_COLUMNS, *more]:
        out = out.withColumn(c, F.col("donor." + c))
    return out.withColumn("donor_name", F.col("donor.name")).drop("donor")
