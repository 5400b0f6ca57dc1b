"""DNS lookup extraction and answer analysis.

A lookup file is the text output of ``dig``: a banner naming the resolver
and options, an optional OPT pseudo-section with the EDNS settings, record
sections, and a footer with timing and size.  Everything here is computed
within the row from the file text, so extraction needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import let, regex_group, strip_ws
from cellmeter.operators.catalog import EXPERIMENT_KEY, usable

FOOTER = ";; Query time:"

# Section header -> short section label stored with each record.
SECTIONS = {
    ";; ANSWER SECTION:": "ans",
    ";; QUESTION SECTION:": "que",
    ";; AUTHORITY SECTION:": "auth",
    ";; ADDITIONAL SECTION:": "add",
}


def _section_of(block: Column) -> Column:
    head = F.substring_index(block, "\n", 1)
    expr = None
    for header, label in SECTIONS.items():
        cond = strip_ws(head) == header
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def record_array(content: Column) -> Column:
    """All class-IN records before the footer, in file order, as an array of structs.

    A record line has at least five white-space separated tokens and ``IN``
    as the third; the value is the fifth token only.
    """
    body = F.substring_index(content, "\n" + FOOTER, 1)
    blocks = F.split(body, r"\n(?=\s*;; [A-Z]+ SECTION:)")

    def block_records(b):
        sec = _section_of(b)
        toks = F.transform(F.split(b, "\n"), lambda l: F.split(strip_ws(l), r"\s+"))
        recs = F.filter(
            toks,
            lambda t: (F.size(t) >= 5) & (F.get(t, 2) == "IN") & ~F.get(t, 0).startswith(";"),
        )
        return F.transform(
            recs,
            lambda t: F.struct(
                sec.alias("section"),
                F.get(t, 0).alias("name"),
                F.get(t, 1).try_cast("int").alias("ttl"),
                F.get(t, 3).alias("record_type"),
                F.get(t, 4).alias("value"),
            ),
        )

    return F.filter(F.flatten(F.transform(blocks, block_records)), lambda r: r["section"].isNotNull())


def is_lookup(content: Column) -> Column:
    """A lookup is usable when its output reached the footer."""
    return content.contains(FOOTER)


def banner(content: Column) -> Column:
    """The line that names the tool's version, the resolver and the options."""
    return F.regexp_extract(content, r"(?m)^; <<>> DiG (\S+) <<>>([^\n]*)", 0)


def resolver_ip(content: Column) -> Column:
    return regex_group(banner(content), r"@(\S+)")


def dns_lookups(files: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """One typed row per DNS lookup file that has a footer.

    `files` is the keyed catalog (one row per name with content).  Adds the
    banner, EDNS and footer columns and keeps the parsed records in a
    ``records`` array for :func:`dns_records` and :func:`answer_addresses`.
    """
    c = F.col("content")
    version = regex_group(banner(c), r"DiG (\S+) <<>>")
    edns_line = regex_group(c, r"(?m)^; EDNS:([^\n]*)", 1)
    flags = F.regexp_extract(edns_line, r"flags:([^;]*);", 1)
    has_edns = edns_line.isNotNull()
    dnssec = (
        F.when(~has_edns, "N/A")
        .when(flags.contains("do"), "yes")
        .when(strip_ws(flags) == "", "error")
        .otherwise("no")
    )
    return (
        usable(files.where(F.col("ok") & (F.col("kind") == "dig")), is_lookup(c), keep_rejected)
        .withColumn("dig_version", F.substring_index(version, "-", 1))
        .withColumn("resolver_ip", resolver_ip(c))
        .withColumn("client_subnet", regex_group(banner(c), r"\+subnet=([^/\s]+)"))
        .withColumn("edns", F.when(has_edns, regex_group(edns_line, r"version: (\d+)").try_cast("int")).otherwise(-1))
        .withColumn("accepted_size", F.when(has_edns, regex_group(edns_line, r"udp: (\d+)").try_cast("int")).otherwise(-1))
        .withColumn("protocol", F.when(has_edns, F.lit("udp")))
        .withColumn("dnssec", dnssec)
        .withColumn("subnet_echoed", c.rlike(r"(?m)^; CLIENT-SUBNET:"))
        .withColumn("query_time_ms", regex_group(c, r"(?m)^;; Query time: (\d+)").try_cast("int"))
        .withColumn("server", regex_group(c, r"(?m)^;; SERVER: ([^\n]*)"))
        .withColumn("when_text", regex_group(c, r"(?m)^;; WHEN: ([^\n]*)"))
        .withColumn("msg_size", regex_group(c, r"rcvd: (\d+)").try_cast("int"))
        .withColumn("records", record_array(c))
    )


def dns_records(lookups: DataFrame) -> DataFrame:
    """One row per record of each lookup, with its 1-based position ``pos``."""
    return lookups.select(
        F.col("name").alias("name_file"), F.posexplode("records").alias("pos0", "r")
    ).select(
        "name_file",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "r.section",
        "r.name",
        "r.ttl",
        "r.record_type",
        "r.value",
    )


def _answers(records: Column, rtype: str) -> Column:
    return F.transform(
        F.filter(records, lambda r: (r["section"] == "ans") & (r["record_type"] == rtype)),
        lambda r: r["value"],
    )


def ipv4_answers() -> Column:
    """The ordered IPv4 addresses that a lookup's answer section gives."""
    return _answers(F.col("records"), "A")


def answer_addresses(lookups: DataFrame) -> DataFrame:
    """Per lookup, the ordered A and AAAA values of its answer section."""
    return lookups.select(
        F.col("name").alias("name_file"),
        *[F.col(c) for c in EXPERIMENT_KEY],
        "resolver_name",
        ipv4_answers().alias("ipv4"),
        _answers(F.col("records"), "AAAA").alias("ipv6"),
    )


def server_addresses(answers: DataFrame) -> DataFrame:
    """Per experiment, the distinct IPv4 addresses returned by any resolver."""
    return (
        answers.select(*EXPERIMENT_KEY, F.explode("ipv4").alias("ip"))
        .distinct()
    )


def cname_chains(lookups: DataFrame) -> DataFrame:
    """Follow each lookup's answer CNAMEs from the queried name.

    Names compare case-insensitively.  Each step replaces the current name
    by the value of the first answer CNAME (lowest position) owned by it;
    the walk stops when there is none or the next name was already visited.
    The loop is bounded by the number of CNAME records, so it always ends.
    """
    ans = F.transform(
        F.filter(F.col("records"), lambda r: r["section"] == "ans"),
        lambda r: F.struct(
            F.lower(r["name"]).alias("n"), F.lower(r["value"]).alias("v"), r["record_type"].alias("t")
        ),
    )
    start = F.lower(F.concat(F.col("target"), F.lit(".")))

    def walk_from(a):
        cnames = F.filter(a, lambda r: r["t"] == "CNAME")
        init = F.struct(
            start.alias("cur"), F.array(start).alias("seen"), F.lit(0).alias("depth"), F.lit(False).alias("done")
        )

        def step(acc, _x):
            nxt = F.try_element_at(
                F.transform(F.filter(cnames, lambda c: c["n"] == acc["cur"]), lambda c: c["v"]), F.lit(1)
            )
            stop = acc["done"] | nxt.isNull() | F.array_contains(acc["seen"], nxt)
            return F.when(stop, F.struct(acc["cur"].alias("cur"), acc["seen"].alias("seen"),
                                         acc["depth"].alias("depth"), F.lit(True).alias("done"))).otherwise(
                F.struct(nxt.alias("cur"), F.array_append(acc["seen"], nxt).alias("seen"),
                         (acc["depth"] + 1).alias("depth"), F.lit(False).alias("done"))
            )

        w = F.aggregate(cnames, init, step)
        return F.struct(
            w["depth"].cast("int").alias("depth"),
            w["cur"].alias("final_name"),
            F.size(F.filter(a, lambda r: (r["t"] == "A") & (r["n"] == w["cur"]))).cast("int").alias("addresses"),
        )

    return lookups.select(F.col("name").alias("name_file"), let(ans, walk_from).alias("c")).select(
        "name_file", "c.depth", "c.final_name", "c.addresses"
    )


def resolver_agreement(answers: DataFrame) -> DataFrame:
    """Per experiment with two or more lookups, how far the resolvers' IPv4 sets overlap.

    Groups are experiments, which hold one lookup per resolver, so the
    per-group lists are small by construction.
    """
    g = answers.groupBy(*EXPERIMENT_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("resolvers"),
        F.collect_list(F.array_distinct("ipv4")).alias("sets"),
    ).where(F.col("resolvers") >= 2)
    union = F.array_distinct(F.flatten("sets"))
    common = F.aggregate(F.col("sets"), F.get(F.col("sets"), 0), lambda acc, s: F.array_intersect(acc, s))
    return g.select(
        *EXPERIMENT_KEY,
        "resolvers",
        F.size(common).cast("int").alias("common"),
        F.size(union).cast("int").alias("union_size"),
    )


def distinct_servers_per_target(answers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct IPv4 addresses per (target, resolver) and per target overall.

    Uses mergeable HLL sketches: one sketch per (target, resolver) is built
    with map-side combining, and the per-target row merges those sketches
    instead of re-reading the addresses.  Small counts are exact because
    the sketch keeps individual coupons until it fills.
    """
    per = (
        answers.select("target", "resolver_name", F.explode("ipv4").alias("ip"))
        .groupBy("target", "resolver_name")
        .agg(F.hll_sketch_agg("ip", lg_config_k).alias("sk"))
    )
    overall = per.groupBy("target").agg(F.hll_union_agg("sk").alias("sk")).select(
        "target", F.lit("all").alias("resolver_name"), "sk"
    )
    both = per.unionByName(overall)
    return both.select("target", "resolver_name", F.hll_sketch_estimate("sk").alias("servers"))


def subnet_support_by_resolver(lookups: DataFrame) -> DataFrame:
    """Per resolver: lookups, subnet requested, subnet echoed and the DNSSEC label mix."""
    def cnt(cond):
        return F.count(F.when(cond, 1))

    return lookups.groupBy("resolver_name").agg(
        F.count(F.lit(1)).alias("lookups"),
        cnt(F.col("subnet_requested")).alias("requested"),
        cnt(F.col("subnet_requested") & F.col("subnet_echoed")).alias("echoed"),
        cnt(F.col("dnssec") == "error").alias("dnssec_error"),
        cnt(F.col("dnssec") == "N/A").alias("dnssec_na"),
        cnt(F.col("dnssec") == "yes").alias("dnssec_yes"),
        cnt(F.col("dnssec") == "no").alias("dnssec_no"),
    )
