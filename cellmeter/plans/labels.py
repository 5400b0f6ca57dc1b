"""Labelling jobs: which modem state each measurement ran under, and reports built on it.

DNS lookups and traceroutes are timed, so they are bracketed by the modem
samples of their node and interface and accepted only when the state was
fresh and unchanged.  Pings and fetches are not timed; they inherit the
label of the accepted traceroute to the same address in the same
experiment.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import context as ctx
from cellmeter.operators import dns, fetch, temporal
from cellmeter.operators.catalog import name_stem
from cellmeter.operators.fetch import packet_handshake
from cellmeter.operators.fleet import day_of
from cellmeter.operators.telemetry import STATE_COLUMNS
from cellmeter.plans.campaign import Campaign

ENRICHED_OUTPUT = [
    "name", "context_ok", "gap_before_s", "gap_after_s", "sample_before_ts", "sample_after_ts",
    "modem_ip", "mccmnc", "operator", "network_technology", "device_state",
]
TIMED = ("dns_lookups", "traceroutes")
INHERITED_OUTPUT = ["context_ok", "operator", "network_technology", "device_state", "modem_ip", "mccmnc", "gap_after_s"]


def _bracketed_traceroutes(c: Campaign) -> DataFrame:
    return ctx.bracket_runs(c.runs(c.traceroutes, "traceroute"), c.states)


def _one_side(c: Campaign, side: str, ts_name: str) -> DataFrame:
    b = _bracketed_traceroutes(c)
    return b.select("name", F.col(f"{side}.ts").alias(ts_name), *[F.col(f"{side}.{s}").alias(s) for s in STATE_COLUMNS])


def sample_before(spark: SparkSession, root: str) -> DataFrame:
    """Backward as-of lookup: latest sample at or before each traceroute's start."""
    return _one_side(Campaign(spark, root), "before", "before_ts")


def sample_after(spark: SparkSession, root: str) -> DataFrame:
    """Forward as-of lookup: earliest sample at or after each traceroute's end."""
    return _one_side(Campaign(spark, root), "after", "after_ts")


def first_sample_within(spark: SparkSession, root: str) -> DataFrame:
    """Interval lookup: earliest sample inside each traceroute's closed interval."""
    return _one_side(Campaign(spark, root), "within", "within_ts")


def enrich_traceroutes(spark: SparkSession, root: str) -> DataFrame:
    """Context block of every traceroute run."""
    return Campaign(spark, root).enriched_traceroutes.select(*ENRICHED_OUTPUT)


def enrich_dns(spark: SparkSession, root: str) -> DataFrame:
    """Context block of every DNS lookup."""
    return Campaign(spark, root).enriched_lookups.select(*ENRICHED_OUTPUT)


def context_check(spark: SparkSession, root: str) -> DataFrame:
    """The context decision of every traceroute run with its reason."""
    return Campaign(spark, root).checked_traceroutes.select("name", "reason", "context_ok")


def pending_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Lookups and traceroutes whose context is still missing or false."""
    c = Campaign(spark, root)
    both = c.enriched_lookups.select("name", "kind", "context_ok").unionByName(
        c.enriched_traceroutes.select("name", "kind", "context_ok")
    )
    return ctx.pending(both).select("name", "kind")


def inherit_ping_context(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with the context of its donor traceroute, NULL without one."""
    c = Campaign(spark, root)
    return ctx.inherit_context(c.pings, c.donors).select("name", *INHERITED_OUTPUT)


def inherit_fetch_context(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch with the context of its donor traceroute, NULL without one."""
    c = Campaign(spark, root)
    fetches = c.parsed(fetch.fetches, [*ctx.DONOR_KEY, "protocol"])
    return ctx.inherit_context(fetches, c.donors).select("name", "protocol", *INHERITED_OUTPUT)


def _synced_pings(c: Campaign) -> DataFrame:
    return ctx.synced(c.pings, c.donors)


def _synced_fetches(c: Campaign) -> DataFrame:
    return ctx.synced(c.fetches, c.donors)


def synced_pings(spark: SparkSession, root: str) -> DataFrame:
    """Only the pings that have a donor, with all context columns copied from it."""
    return _synced_pings(Campaign(spark, root)).select(
        "name", "successful", "avg_rtt_ms", "loss_pct", "context_ok", "gap_before_s", "gap_after_s",
        "sample_before_ts", "sample_after_ts", "operator", "network_technology", "mccmnc",
    )


def synced_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Only the fetches that have a donor, with all context columns copied from it."""
    return _synced_fetches(Campaign(spark, root)).select(
        "name", "protocol", "http_code", "time_total", "context_ok", "gap_before_s", "gap_after_s",
        "operator", "network_technology", "mccmnc",
    )


def context_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of traceroute runs per day and node type with a usable context, and why not."""
    c = Campaign(spark, root)
    nodes = c.table("nodes").select("node_id", F.col("type").alias("node_type"))
    runs = c.checked_traceroutes.select("node_id", "start_ts", "reason")
    j = runs.join(nodes, "node_id", "left").withColumn("node_type", F.coalesce("node_type", F.lit("unknown")))

    def n(r):
        return F.count(F.when(F.col("reason") == r, 1)).alias(r)

    return j.groupBy(day_of(F.col("start_ts")).alias("day"), "node_type").agg(
        F.count(F.lit(1)).alias("runs"), n("ok"), n("missing"), n("changed"), n("far")
    )


def ping_rtt_by_operator(spark: SparkSession, root: str) -> DataFrame:
    """Ping latency per operator, radio technology and target over synced pings."""
    s = _synced_pings(Campaign(spark, root)).where("successful")
    return s.groupBy("operator", "network_technology", "target").agg(
        F.count(F.lit(1)).alias("pings"),
        F.avg("avg_rtt_ms").alias("mean_avg_rtt_ms"),
        F.max("max_rtt_ms").alias("max_rtt_ms"),
        F.avg("loss_pct").alias("mean_loss_pct"),
    )


def least_covering(value: str, share: float) -> Column:
    """The least measured value that at least `share` of the group's values do not exceed."""
    return F.expr(f"percentile_disc({share}) within group (order by {value})")


def resolver_latency_by_operator(spark: SparkSession, root: str) -> DataFrame:
    """DNS query time per resolver, operator and radio technology, over lookups with an accepted context."""
    c = Campaign(spark, root)
    known = c.enriched_lookups.where("context_ok").select("name", "operator", "network_technology")
    timed = c.parsed(dns.dns_lookups, ["resolver_name", "query_time_ms"]).select("name", "resolver_name", "query_time_ms").join(known, "name")
    return timed.groupBy("resolver_name", "operator", "network_technology").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.avg("query_time_ms").alias("mean_ms"),
        least_covering("query_time_ms", 0.5).cast("int").alias("p50_ms"),
        least_covering("query_time_ms", 0.95).cast("int").alias("p95_ms"),
        F.max("query_time_ms").cast("int").alias("max_ms"),
    )


def handshake_by_operator(spark: SparkSession, root: str) -> DataFrame:
    """TCP handshake time per operator and protocol, over captured fetches that inherited a context."""
    c = Campaign(spark, root)
    known = ctx.inherit_context(c.parsed(fetch.fetches, [*ctx.DONOR_KEY, "protocol"]), c.donors).where("context_ok").select(
        name_stem(F.col("name")).alias("stem"), "operator", "protocol"
    )
    return packet_handshake(c.packets, known).join(known, "stem").groupBy("operator", "protocol").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count("handshake_s").alias("handshakes"),
        F.avg("handshake_s").alias("mean_handshake_s"),
        least_covering("handshake_s", 0.5).alias("p50_handshake_s"),
    )


# Relative accuracy of the approximate percentiles: rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_rtt_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of answered probe RTTs per operator.

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches, so one operator with most of the probes needs no single task
    holding all its values.
    """
    c = Campaign(spark, root)
    synced = ctx.synced(c.pings_with_probes, c.donors).where("successful")
    j = synced.select("operator", F.explode("probes.rtt_ms").alias("rtt_ms"))
    q = F.percentile_approx("rtt_ms", F.array(F.lit(0.5), F.lit(0.95)), QUANTILE_ACCURACY)
    return j.groupBy("operator").agg(F.count(F.lit(1)).alias("probes"), q.alias("q")).select(
        "operator", "probes", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms")
    )


def fetch_timing_by_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Fetch phase timings per target, protocol and radio technology for synced fetches."""
    s = _synced_fetches(Campaign(spark, root))
    return s.groupBy("target", "protocol", "network_technology").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("http_code").between(200, 399), 1)).alias("ok"),
        F.avg("time_connect").alias("mean_connect_s"),
        F.avg("time_total").alias("mean_total_s"),
    )


def nearest_in_second(spark: SparkSession, root: str) -> DataFrame:
    """Each captured packet matched to the closest modem sample in the same rounded second."""
    c = Campaign(spark, root)
    linked = c.linked_packets.select("stem", "node_id", "interface")
    left = c.packets.select("stem", "frame_number", "frame_time_epoch").join(linked, "stem")
    return temporal.nearest_in_second(
        left, c.states,
        left_keys=["node_id", "interface"], right_keys=["node_id", "interface_name"],
        left_ts="frame_time_epoch", right_ts="ts", left_id=["stem", "frame_number"],
    )


# --- labelled tables ----------------------------------------------------------

def label_tables(c: Campaign) -> dict[str, DataFrame]:
    """Header tables of `c` with their context block filled, without the files' text.

    Lookups and traceroutes are bracketed as narrow run rows and the
    decision is joined back by name; pings and fetches inherit from the
    accepted traceroutes of the same view.
    """
    h = headers_of(c)
    ctx_cols = [col for col in ctx.CONTEXT_COLUMNS]
    out = {}
    for table, enriched in (("dns_lookups", c.enriched_lookups), ("traceroutes", c.enriched_traceroutes)):
        block = enriched.select("name", *ctx_cols)
        out[table] = h[table].drop(*[x for x in ctx_cols if x in h[table].columns]).join(block, "name", "left")
    out["pings"] = ctx.inherit_context(h["pings"], c.donors)
    out["fetches"] = ctx.inherit_context(h["fetches"], c.donors)
    return out


def refresh_labels(previous: dict[str, DataFrame], samples: DataFrame, pings: DataFrame, fetches: DataFrame,
                   limit_s: int = ctx.LIMIT_S) -> dict[str, DataFrame]:
    """Retry lookups and traceroutes whose flag is not true with `samples`, then re-propagate.

    Rows already true keep every value.  `previous` holds the labelled
    ``dns_lookups`` and ``traceroutes``; `pings` and `fetches` are the
    header tables to label from the refreshed traceroutes.
    """
    out = {}
    for table, kind in (("dns_lookups", "dig"), ("traceroutes", "traceroute")):
        prev = previous[table]
        final = prev.where(F.col("context_ok").eqNullSafe(F.lit(True)))
        todo = ctx.pending(prev)
        runs = todo.select("name", F.lit(kind).alias("kind"), "node_id", "interface", "start_ts", "end_ts")
        block = ctx.enrich_bounded(runs, samples, limit_s).select("name", *ctx.CONTEXT_COLUMNS)
        retried = todo.drop(*ctx.CONTEXT_COLUMNS).join(block, "name", "left")
        out[table] = final.unionByName(retried.select(*final.columns))
    donors = ctx.donors(out["traceroutes"])
    out["pings"] = ctx.inherit_context(pings, donors)
    out["fetches"] = ctx.inherit_context(fetches, donors)
    return out


def _flags(labelled: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, kind in (("dns_lookups", F.lit("dig")), ("traceroutes", F.lit("traceroute")),
                        ("pings", F.lit("fping")), ("fetches", F.col("protocol"))):
        parts.append(labelled[table].select("name", kind.alias("kind"), "context_ok"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_labelled(c: Campaign, labelled: dict[str, DataFrame], out: str) -> None:
    """Write the labelled measurement tables and the synced ping and fetch tables under `out`."""
    from cellmeter.plans import tables as tbl

    tbl.write_tables(tbl.build_tables(c, labelled), out)
    write_synced(c, out)


def write_synced(c: Campaign, out: str, donors: DataFrame | None = None) -> dict[str, str]:
    """Write ``synced_pings`` and ``synced_fetches``, each sorted by its id within a day; `donors` may replace those of `c`."""
    from cellmeter.plans import tables as tbl

    paths, donors = {}, c.donors if donors is None else donors
    for name, df, id_col, table in (("synced_pings", ctx.synced(c.pings, donors), "ping_id", "pings"),
                                    ("synced_fetches", ctx.synced(c.fetches, donors), "fetch_id", "fetches")):
        d = tbl._ids(df, id_col).withColumn("day", day_of(F.col("container_ts")))
        p = f"{out.rstrip('/')}/{name}"
        tbl.write_table(tbl.conformed(table, d).drop("issues"), p, [id_col])
        paths[name] = p
    return paths


def label_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Label every newly loaded lookup and traceroute, pass labels on to pings and fetches, and write them."""
    from cellmeter.plans import tables as tbl
    from cellmeter.session import scratch_path

    c = Campaign(spark, root, new_only=True).keep_files().keep_labels()
    out = scratch_path(spark, "label_measurements")
    try:
        write_labelled(c, label_tables(c), out)
    finally:
        c.release()
    columns = "filename string, protocol string, context_ok boolean"
    written = {t: spark.read.schema(columns).parquet(f"{out}/{t}").withColumnRenamed("filename", "name") for t in tbl.HEADER_ID}
    return _flags(written)


def build_synced_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the synced ping and fetch tables of all files; their union."""
    from cellmeter.session import scratch_path

    c = Campaign(spark, root).keep_labels()
    try:
        paths = write_synced(c, scratch_path(spark, "build_synced_tables"))
    finally:
        c.release()
    cols = ["operator", "network_technology", "modem_ip", "mccmnc", "device_state", "gap_before_s", "gap_after_s"]
    p = spark.read.parquet(paths["synced_pings"]).select("filename", F.lit("fping").alias("kind"), *cols)
    f = spark.read.parquet(paths["synced_fetches"]).select("filename", F.col("protocol").alias("kind"), *cols)
    return p.unionByName(f).withColumnRenamed("filename", "name")


def rewrite_affected_days(refreshed: dict[str, DataFrame], previous: dict[str, DataFrame], out: str) -> None:
    """Rewrite only the day partitions that held a lookup or traceroute still pending before.

    Details carry no label, so their tables stay as they are.
    """
    from cellmeter.plans import tables as tbl

    days = None
    for table in ("dns_lookups", "traceroutes"):
        d = ctx.pending(previous[table]).select(day_of(F.col("container_ts")).alias("day"))
        days = d if days is None else days.unionByName(d)
    days = days.distinct()
    for name, df in refreshed.items():
        t = tbl.conformed(name, df.withColumn("day", day_of(F.col("container_ts")))).drop("issues").join(days, "day", "left_semi")
        tbl.write_table(t, f"{out.rstrip('/')}/{name}", [tbl.HEADER_ID[name]])


def refresh_job(first: Campaign, full: Campaign, out: str) -> DataFrame:
    """Label with `first`'s samples and write, then refresh with `full`'s samples.

    Returns every labelled measurement's final flag and whether it changed
    from the first pass (NULL equal to NULL).
    """
    first.keep_files().keep_labels()
    full.keep_files().keep_labels()
    before = label_tables(first)
    for t in TIMED:
        before[t] = before[t].persist(StorageLevel.MEMORY_AND_DISK)
    write_labelled(first, before, out)
    h = headers_of(full)
    after = refresh_labels(before, full.states, h["pings"], h["fetches"])
    for t in TIMED:
        after[t] = after[t].persist(StorageLevel.MEMORY_AND_DISK)
    rewrite_affected_days(after, before, out)
    write_synced(full, out, ctx.donors(after["traceroutes"]))
    a = _flags(after)
    b = _flags(before).select("name", F.col("context_ok").alias("_before"))
    report = a.join(b, "name", "left").select(
        "name", "kind", "context_ok", (~F.col("context_ok").eqNullSafe(F.col("_before"))).alias("changed")
    )
    report.write.mode("overwrite").parquet(f"{out}/refreshed")
    for t in TIMED:
        before[t].unpersist()
        after[t].unpersist()
    first.release()
    full.release()
    return full.spark.read.schema(report.schema).parquet(f"{out}/refreshed")


def headers_of(c: Campaign) -> dict[str, DataFrame]:
    """Header tables of `c` without the text and the records, which only their details need."""
    from cellmeter.plans import tables as tbl

    return {name: df.drop("content", "records") for name, df in tbl.headers(c).items()}
