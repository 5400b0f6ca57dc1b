"""Ping extraction: run summaries and per-probe rows of ``fping`` output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import let, regex_group, strip_ws
from cellmeter.operators.catalog import usable

SUMMARY = r"xmt/rcv/%loss = (\d+)/(\d+)/(\d+(?:\.\d+)?)%"
MINAVGMAX = r"min/avg/max = (\d+(?:\.\d+)?)/(\d+(?:\.\d+)?)/(\d+(?:\.\d+)?)"
PROBE = (
    r"^\s*(\S+)\s+:\s+\[(\d+)\],\s+(\d+) bytes,\s+(\d+(?:\.\d+)?) ms\s+"
    r"\((\d+(?:\.\d+)?) avg,\s+(\d+(?:\.\d+)?)% loss\)"
)


def _successful(c: Column) -> Column:
    nonempty = F.filter(F.split(c, "\n"), lambda l: strip_ws(l) != "")
    last = F.try_element_at(nonempty, F.lit(-1))
    return ~F.coalesce(last.contains("Failed"), F.lit(False)) & c.contains("xmt/rcv/%loss")


def pings(files: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """One row per ping run with its printed statistics; failed runs have NULL statistics."""
    c = F.col("content")
    ok = _successful(c)

    def stat(pat, g, t):
        return F.when(ok, regex_group(c, pat, g).try_cast(t))

    return (
        usable(files.where(F.col("ok") & (F.col("kind") == "fping")), F.length(c) > 0, keep_rejected)
        .withColumn("protocol", F.lit("ICMP"))
        .withColumn("successful", ok)
        .withColumn("sent", stat(SUMMARY, 1, "int"))
        .withColumn("received", stat(SUMMARY, 2, "int"))
        .withColumn("loss_pct", stat(SUMMARY, 3, "double"))
        .withColumn("min_rtt_ms", stat(MINAVGMAX, 1, "double"))
        .withColumn("avg_rtt_ms", stat(MINAVGMAX, 2, "double"))
        .withColumn("max_rtt_ms", stat(MINAVGMAX, 3, "double"))
    )


def probe_array(content: Column) -> Column:
    """Answered probes of a run in line order, first line winning per probe number."""
    lines = F.filter(F.split(content, "\n"), lambda l: l.contains("(") & ~l.contains("[<") & l.rlike(PROBE))
    parsed = F.transform(
        lines,
        lambda l: F.struct(
            F.regexp_extract(l, PROBE, 2).try_cast("int").alias("probe_no"),
            F.regexp_extract(l, PROBE, 1).alias("ip"),
            F.regexp_extract(l, PROBE, 3).try_cast("int").alias("probe_size"),
            F.regexp_extract(l, PROBE, 4).try_cast("double").alias("rtt_ms"),
            F.regexp_extract(l, PROBE, 5).try_cast("double").alias("running_avg_rtt_ms"),
            F.regexp_extract(l, PROBE, 6).try_cast("double").alias("running_loss_pct"),
        ),
    )

    def first_per_probe(ps):
        nos = F.array_distinct(F.transform(ps, lambda p: p["probe_no"]))
        return F.transform(nos, lambda n: F.get(F.filter(ps, lambda p: p["probe_no"] == n), 0))

    return let(parsed, first_per_probe)


def with_probes(ping_runs: DataFrame) -> DataFrame:
    """Add the ``probes`` array to ping runs; failed ones have none."""
    return ping_runs.withColumn("probes", F.when(F.col("successful"), probe_array(F.col("content"))))


def ping_probes(ping_runs: DataFrame) -> DataFrame:
    """One row per answered probe of each successful run."""
    runs = ping_runs if "probes" in ping_runs.columns else with_probes(ping_runs)
    return (
        runs.where("successful")
        .select("name", F.explode("probes").alias("p"))
        .select("name", "p.probe_no", "p.ip", "p.probe_size", "p.rtt_ms", "p.running_avg_rtt_ms", "p.running_loss_pct")
    )
