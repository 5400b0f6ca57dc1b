"""Traceroute extraction: run headers and per-hop responders.

Hop lines are parsed token by token within the row:  an address (dotted
IPv4 or anything containing ``:``), an RTT written ``x ms``, an annotation
such as ``!H`` right after an RTT, and ``*`` for a lost probe.  A bare RTT
belongs to the nearest address before it on the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import let, regex_group, tokens
from cellmeter.operators.catalog import usable

IPV4 = r"^\d{1,3}(\.\d{1,3}){3}$"
NUMBER = r"^\d+(\.\d+)?$"
# "name (address)" as printed when responder names are resolved.
NAMED_RESPONDER = r"(\S+)\s+\(([^()\s]*)\)"


def _lines(c: Column) -> Column:
    return F.split(c, "\n")


def header_index(content: Column) -> Column:
    """1-based index of the first line not starting with ``[WARN]`` (0 if none)."""
    return F.array_position(F.transform(_lines(content), lambda l: l.startswith("[WARN]")), F.lit(False))


def traceroute_header(content: Column) -> Column:
    return F.get(_lines(content), header_index(content) - 1)


def is_trace(content: Column) -> Column:
    """A run is accepted when its header is a ``traceroute to`` line without error text."""
    h = traceroute_header(content)
    return F.coalesce(
        h.startswith("traceroute to ") & ~h.contains("Name or service not known") & ~h.contains("ERROR"),
        F.lit(False),
    )


def traceroutes(files: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """One row per accepted traceroute run, with max hops and probe size from its header."""
    h = traceroute_header(F.col("content"))
    return (
        usable(files.where(F.col("ok") & (F.col("kind") == "traceroute")), is_trace(F.col("content")), keep_rejected)
        .withColumn("max_hops", regex_group(h, r"(\d+) hops max").try_cast("int"))
        .withColumn("probe_size", regex_group(h, r"(\d+) byte packets").try_cast("int"))
        .withColumn("protocol", F.lit("NA"))
    )


def _is_address(t: Column) -> Column:
    return t.rlike(IPV4) | t.contains(":")


def _line_entries(line: Column) -> Column:
    """Entries (hop, ip, rtt_us, annotation) of one hop line, in line order."""
    parsed = F.struct(
        F.regexp_extract(line, r"^\s*(\d+)", 1).try_cast("int").alias("hop"),
        tokens(F.regexp_replace(line, r"^\s*\d+", "")).alias("toks"),
    )

    def per_line(x):
        toks = x["toks"]
        kinds_expr = F.transform(
            toks,
            lambda t, i: F.struct(
                t.alias("tok"),
                _is_address(t).alias("addr"),
                (t.rlike(NUMBER) & (F.get(toks, i + 1) == "ms")).alias("rtt"),
                F.get(toks, i + 2).alias("next2"),
            ),
        )

        def entries(kinds):
            def entry(k, i):
                last_addr = F.try_element_at(
                    F.filter(F.slice(kinds, 1, i), lambda j: j["addr"]), F.lit(-1)
                )
                nxt = k["next2"]
                return F.struct(
                    k["rtt"].alias("is_rtt"),
                    x["hop"].alias("hop"),
                    last_addr["tok"].alias("ip"),
                    (k["tok"].try_cast("double") * 1000.0).cast("int").alias("rtt_us"),
                    F.when(nxt.contains("!"), nxt).otherwise(F.lit("0")).alias("ann"),
                )

            return F.filter(F.transform(kinds, entry), lambda e: e["is_rtt"] & e["ip"].isNotNull())

        return let(kinds_expr, entries)

    return let(parsed, per_line)


def hop_array(content: Column, named: bool = False) -> Column:
    """All (hop, ip, rtt_us[], annotations[]) rows of a run as an array, in hop-line order.

    An address that reappears on the same hop adds its RTTs to its first row.
    With `named`, ``name (address)`` pairs are read as the address alone.
    """
    lines = _lines(content)

    def from_lines(ls):
        hidx = F.array_position(F.transform(ls, lambda l: l.startswith("[WARN]")), F.lit(False))
        after = F.slice(ls, hidx + 1, F.greatest(F.size(ls) - hidx, F.lit(0)))
        hop_lines = F.filter(after, lambda l: l.rlike(r"^\s*\d+(\s|$)"))
        if named:
            hop_lines = F.transform(hop_lines, lambda l: F.regexp_replace(l, NAMED_RESPONDER, "$2"))
        return F.flatten(F.transform(hop_lines, _line_entries))

    def group(entries):
        keys = F.array_distinct(F.transform(entries, lambda e: F.struct(e["hop"].alias("hop"), e["ip"].alias("ip"))))
        return F.transform(
            keys,
            lambda k: let(
                F.filter(entries, lambda e: (e["hop"] == k["hop"]) & (e["ip"] == k["ip"])),
                lambda mine: F.struct(
                    k["hop"].alias("hop"),
                    k["ip"].alias("ip"),
                    F.transform(mine, lambda e: e["rtt_us"]).alias("rtt_us"),
                    F.transform(mine, lambda e: e["ann"]).alias("annotations"),
                ),
            ),
        )

    return let(let(lines, from_lines), group)


def with_hops(runs: DataFrame, named: bool = False) -> DataFrame:
    """Add the ``hops`` array to accepted runs."""
    return runs.withColumn("hops", hop_array(F.col("content"), named))


def traceroute_hops(runs: DataFrame, named: bool = False) -> DataFrame:
    """One row per (hop, responder) of each run with ordered RTTs (µs) and annotations."""
    r = runs if "hops" in runs.columns else with_hops(runs, named)
    return r.select("name", F.explode("hops").alias("h")).select(
        "name", "h.hop", "h.ip", "h.rtt_us", "h.annotations"
    )


def traceroute_path_summary(runs: DataFrame, *more: str) -> DataFrame:
    """Per run: last hop answered, whether the destination answered, its lowest RTT, responders, and its columns `more`."""
    hops = F.col("hops")
    at_dst = F.filter(hops, lambda h: h["ip"] == F.col("dst_ip"))
    return runs.select(
        "name",
        F.array_max(F.transform(hops, lambda h: h["hop"])).alias("last_hop"),
        (F.size(at_dst) > 0).alias("reached"),
        F.array_min(F.flatten(F.transform(at_dst, lambda h: h["rtt_us"]))).alias("dst_min_rtt_us"),
        F.size(hops).cast("int").alias("responders"),
        *more,
    )


#: IPv4 ranges of private networks, shared carrier addresses included, by how their text begins.
PRIVATE = r"^(10|192\.168|172\.(1[6-9]|2[0-9]|3[01])|100\.(6[4-9]|[7-9][0-9]|1[01][0-9]|12[0-7]))\."


def is_public(ip: Column) -> Column:
    return ~ip.rlike(PRIVATE)


def path_of(hops: Column) -> Column:
    """The path: per hop in hop order, the smallest responder address text."""
    hop_nos = F.array_sort(F.array_distinct(F.transform(hops, lambda h: h["hop"])))
    return F.transform(
        hop_nos, lambda n: F.array_min(F.transform(F.filter(hops, lambda h: h["hop"] == n), lambda h: h["ip"]))
    )


def route_changes(runs: DataFrame, bucket_s: int = 86400) -> DataFrame:
    """Whether each run's path differs from the previous run's to the same address.

    Runs are ordered per (node_id, interface, dst_ip) by start time, then
    name.  The previous run is found with a bucketed neighbour lookup, so a
    busy node and address pair spreads over many tasks.
    """
    from cellmeter.operators.temporal import previous_row

    r = runs.select("name", "node_id", "interface", "dst_ip", "start_ts", path_of(F.col("hops")).alias("path"))
    bucket = F.floor(F.col("start_ts") / F.lit(float(bucket_s))).cast("bigint")
    p = previous_row(r, keys=["node_id", "interface", "dst_ip"], order=["start_ts", "name"], cols=["path"],
                     out="prev", bucket=bucket)
    return p.where(F.col("prev").isNotNull()).select(
        "name",
        F.col("prev.name").alias("previous_name"),
        (~F.col("path").eqNullSafe(F.col("prev.path"))).alias("changed"),
    )
