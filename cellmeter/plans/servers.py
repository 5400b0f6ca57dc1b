"""What was measured to the servers behind each target, and which servers users are sent to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.operators import dns, fetch, ping, traceroute
from cellmeter.operators.catalog import EXPERIMENT_KEY
from cellmeter.operators.fleet import day_of
from cellmeter.plans.campaign import Campaign

ADDRESS_KEY = [*EXPERIMENT_KEY, "ip"]
#: What is measured to each server address: the kind and the columns that it gives.
PROBES = {
    "traceroute": {"last_hop": "int", "reached": "boolean", "operator": "string", "network_technology": "string"},
    "fping": {"ping_ok": "boolean", "avg_rtt_ms": "double"},
    "tcp": {"tcp_total_s": "double"},
    "tls": {"tls_total_s": "double"},
}


def server_probes(spark: SparkSession, root: str) -> DataFrame:
    """Everything measured to each server address of an experiment, with the kinds of probe that are missing.

    An address counts if a resolver named it or if anything was measured to it.
    Of repeated measurements, the one that arrived first counts.
    """
    c = Campaign(spark, root)
    address = [*EXPERIMENT_KEY, "dst_ip"]
    context = c.enriched_traceroutes.select("name", *address, "operator", "network_technology")
    traced = c.parsed(lambda files, rejected: traceroute.with_hops(traceroute.traceroutes(files, rejected)), ["dst_ip", "hops"])
    summary = traceroute.traceroute_path_summary(traced, "first_uploaded_at", "first_source").join(context, "name")
    pings = c.parsed(ping.pings, [*address, "successful", "avg_rtt_ms"]).withColumn("ping_ok", F.col("successful"))
    fetches = c.parsed(fetch.fetches, [*address, "kind", "time_total"])

    def part(df, **probes):
        arrival = F.struct("first_uploaded_at", "first_source", "name").alias("arrival")
        return df.select(*EXPERIMENT_KEY, F.col("dst_ip").alias("ip"), arrival, *[probe.alias(kind) for kind, probe in probes.items()])

    timed = {kind: F.when(F.col("kind") == kind, F.struct(F.col("time_total").alias(f"{kind}_total_s"))) for kind in ("tcp", "tls")}
    parts = [part(summary, traceroute=F.struct(*PROBES["traceroute"])), part(pings, fping=F.struct(*PROBES["fping"])), part(fetches, **timed)]
    parts.append(c.answers.select(*EXPERIMENT_KEY, F.explode("ipv4").alias("ip"), "resolver_name").distinct())
    # One grouping joins all kinds. Each row has one of them, so an address missing from some keeps the others.
    met = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*ADDRESS_KEY).agg(
        F.array_sort(F.collect_set("resolver_name")).alias("resolvers"),
        *[F.min_by(kind, F.when(F.col(kind).isNotNull(), F.col("arrival"))).alias(kind) for kind in PROBES],
    )
    missing = F.array_compact(F.array(*[F.when(F.col(kind).isNull(), F.lit(kind)) for kind in sorted(PROBES)]))
    return met.select(*ADDRESS_KEY, "resolvers", *[f"{kind}.{column}" for kind, columns in PROBES.items() for column in columns], missing.alias("missing"))


def server_turnover(answers: DataFrame) -> DataFrame:
    """Per target and day (ipv4 lists in `answers`), the addresses, those never seen before, and those gone since the day before.

    The day before is the target's last earlier day with any address. Each
    address is followed on its own, so no day's set is held together.
    """
    seen = answers.select("target", "day", F.explode("ipv4").alias("ip")).distinct()
    days = seen.select("target", "day").distinct().withColumn("next_day", F.lead("day").over(Window.partitionBy("target").orderBy("day")))
    own = Window.partitionBy("target", "ip").orderBy("day")
    followed = seen.withColumns({"first": F.lag("day").over(own).isNull(), "again": F.lead("day").over(own)}).join(days, ["target", "day"])
    lost = F.col("next_day").isNotNull() & ~F.col("again").eqNullSafe(F.col("next_day"))
    each = F.array(
        F.struct("day", F.lit(1).alias("here"), F.col("first").cast("int").alias("new"), F.lit(0).alias("gone")),
        F.struct(F.col("next_day").alias("day"), F.lit(0).alias("here"), F.lit(0).alias("new"), lost.cast("int").alias("gone")),
    )
    return followed.select("target", F.inline(each)).where("day is not null").groupBy("target", "day").agg(
        F.sum("here").alias("addresses"), F.sum("new").alias("first_seen"), F.sum("gone").alias("gone")
    )


def server_turnover_daily(spark: SparkSession, root: str) -> DataFrame:
    """How the set of servers behind each target changes from one measured day to the next."""
    lookups = Campaign(spark, root).lookups
    return server_turnover(lookups.select("target", day_of(F.col("start_ts")).alias("day"), dns.ipv4_answers().alias("ipv4")))


def _times(pings: DataFrame) -> DataFrame:
    """The least mean round-trip time to each address pinged in an experiment."""
    return pings.where("avg_rtt_ms is not null").groupBy(*EXPERIMENT_KEY, F.col("dst_ip").alias("ip")).agg(F.min("avg_rtt_ms").alias("time"))


def server_choice_cost(spark: SparkSession, root: str) -> DataFrame:
    """What users of a target wait longer because their resolver names a slower server first than the fastest one known."""
    c = Campaign(spark, root)
    times = _times(c.pings)
    best = times.groupBy(*EXPERIMENT_KEY).agg(F.min("time").alias("best"))
    first = c.answers.select(*EXPERIMENT_KEY, "resolver_name", F.get("ipv4", F.lit(0)).alias("ip")).where("ip is not null")
    met = first.join(times, ADDRESS_KEY).join(best, EXPERIMENT_KEY)
    return met.groupBy("target", "resolver_name").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(F.col("time") == F.col("best")).alias("fastest"),
        F.avg("time").alias("mean_first_ms"), F.avg("best").alias("mean_best_ms"), F.max(F.col("time") - F.col("best")).alias("worst_extra_ms"),
    )


def resolver_penalty(waits: DataFrame, own: str = "default") -> DataFrame:
    """Mean wait with each resolver against the operator's `own` one, over experiments that used both under one operator.

    `waits` has the experiment key, resolver_name, operator and wait_ms, one row
    for each resolver of an experiment.
    """
    with_own = waits.where(F.col("resolver_name") == own).select(*EXPERIMENT_KEY, F.col("operator").alias("_operator"), F.col("wait_ms").alias("_wait"))
    pairs = waits.where(F.col("resolver_name") != own).join(with_own, EXPERIMENT_KEY).where(F.col("operator").eqNullSafe(F.col("_operator")))
    return pairs.groupBy("operator", "resolver_name").agg(
        F.count(F.lit(1)).alias("experiments"), F.avg("_wait").alias("default_wait_ms"), F.avg("wait_ms").alias("resolver_wait_ms")
    )


def public_resolver_penalty(spark: SparkSession, root: str) -> DataFrame:
    """How long users wait for a server's first reply with each public resolver, and with their operator's own.

    The wait is the lookup's time and the round trip to the nearest server that it named.
    """
    c = Campaign(spark, root)
    context = c.enriched_lookups.where("context_ok").select("name", "operator")
    lookups = c.parsed(dns.dns_lookups, [*EXPERIMENT_KEY, "resolver_name", "start_ts", "query_time_ms", "records"])
    timed = lookups.where("query_time_ms is not null").select("name", *EXPERIMENT_KEY, "resolver_name", "start_ts", "query_time_ms", F.explode(F.array_distinct(dns.ipv4_answers())).alias("ip"))
    wait = F.struct((F.col("query_time_ms") + F.col("time")).alias("wait_ms"), "operator")
    pings = c.parsed(ping.pings, [*EXPERIMENT_KEY, "dst_ip", "avg_rtt_ms"])
    met = timed.join(_times(pings), ADDRESS_KEY).join(context, "name")
    # Of several lookups with one resolver the first counts, with its nearest server.
    first = met.groupBy(*EXPERIMENT_KEY, "resolver_name").agg(F.min_by(wait, F.struct("start_ts", "name", "time")).alias("w"))
    return resolver_penalty(first.select(*EXPERIMENT_KEY, "resolver_name", "w.operator", "w.wait_ms"))
