"""Extraction jobs: result files to typed measurement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import catalog as cat
from cellmeter.operators import dns, fetch, ping, traceroute
from cellmeter.plans.campaign import Campaign
from cellmeter.sources import artifacts as art


def read_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct measurement-text and fetch files with their content."""
    return art.read_artifacts(Campaign(spark, root).artifacts)


def catalog_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct result file classified by tool with the keys from its name."""
    return Campaign(spark, root).names.select(
        "name", "kind", "ok", "target", "interface", "container_ts", "node_id",
        "start_ts", "end_ts", "dst_ip", "resolver_name", "subnet_requested",
    )


def experiments(spark: SparkSession, root: str) -> DataFrame:
    """Experiments: files grouped by (target, interface, container_ts, node_id)."""
    return cat.experiments(Campaign(spark, root).names)


def measurement_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable experiment and measurement ids for every parsable file."""
    return cat.measurement_ids(Campaign(spark, root).names)


def dns_lookups(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per DNS lookup."""
    return Campaign(spark, root).lookup_headers.select(
        "name", "node_id", "resolver_name", "start_ts", "end_ts", "dig_version", "resolver_ip",
        "client_subnet", "edns", "accepted_size", "protocol", "dnssec", "subnet_echoed",
        "query_time_ms", "server", "when_text", "msg_size",
    )


def dns_records(spark: SparkSession, root: str) -> DataFrame:
    """Every class-IN record of every lookup, duplicates kept."""
    return dns.dns_records(Campaign(spark, root).lookups)


def answer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup, the ordered IPv4 and IPv6 answers."""
    return Campaign(spark, root).answers.select("name_file", "ipv4", "ipv6")


def server_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, the distinct IPv4 answers of all its resolvers."""
    return dns.server_addresses(Campaign(spark, root).answers)


def cname_chains(spark: SparkSession, root: str) -> DataFrame:
    """CNAME chain length and final name of each lookup."""
    return dns.cname_chains(Campaign(spark, root).lookups)


def resolver_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the resolvers' IPv4 answers per experiment."""
    return dns.resolver_agreement(Campaign(spark, root).answers)


def distinct_servers_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct server addresses per target and resolver, and per target."""
    return dns.distinct_servers_per_target(Campaign(spark, root).answers)


def subnet_support_by_resolver(spark: SparkSession, root: str) -> DataFrame:
    """Client-subnet echo and DNSSEC label mix per resolver."""
    return dns.subnet_support_by_resolver(Campaign(spark, root).lookup_headers)


def traceroutes(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted traceroute run."""
    return Campaign(spark, root).traceroutes.select(
        "name", "target", "interface", "dst_ip", "container_ts", "node_id", "start_ts", "end_ts",
        "max_hops", "probe_size", "protocol",
    )


def traceroute_hops(spark: SparkSession, root: str) -> DataFrame:
    """Per hop and responder of each run: RTTs in µs and annotations."""
    return traceroute.traceroute_hops(Campaign(spark, root).traceroutes_with_hops)


def traceroute_hops_named(spark: SparkSession, root: str) -> DataFrame:
    """Hop rows reading ``name (address)`` responders as their address."""
    return traceroute.traceroute_hops(Campaign(spark, root).traceroutes_with_named_hops)


def traceroute_path_summary(spark: SparkSession, root: str) -> DataFrame:
    """How far each traceroute got."""
    return traceroute.traceroute_path_summary(Campaign(spark, root).traceroutes_with_hops)


def pings(spark: SparkSession, root: str) -> DataFrame:
    """One row per ping run with its printed statistics."""
    return Campaign(spark, root).pings.select(
        "name", "target", "interface", "dst_ip", "container_ts", "node_id", "protocol", "successful",
        "sent", "received", "loss_pct", "min_rtt_ms", "avg_rtt_ms", "max_rtt_ms",
    )


def ping_probes(spark: SparkSession, root: str) -> DataFrame:
    """One row per answered probe of each successful run."""
    return ping.ping_probes(Campaign(spark, root).pings_with_probes)


def fetches(spark: SparkSession, root: str) -> DataFrame:
    """One row per fetch with its trailer metrics."""
    return Campaign(spark, root).fetches.select(
        "name", "protocol", "node_id", "dst_ip", *[c for c in (
            "http_code", "http_connect", "local_ip", "local_port", "num_redirects", "size_download",
            "ssl_verify_result")], *fetch.DOUBLE_METRICS,
    )


def read_packet_exports(spark: SparkSession, root: str) -> DataFrame:
    """Packet-export lines split into their tab-separated fields."""
    return fetch.read_packet_exports(Campaign(spark, root).table("packet_exports")).select(
        "stem", "line_no", "fields", "n_fields"
    )


def fetch_packets(spark: SparkSession, root: str) -> DataFrame:
    """Typed captured frames, one per (capture, frame number)."""
    return Campaign(spark, root).packets.drop("line_no")


def link_packets(spark: SparkSession, root: str) -> DataFrame:
    """Captures attached to their fetch."""
    return Campaign(spark, root).linked_packets.select(
        "stem", "protocol", "packets", "first_frame_time", "last_frame_time"
    )


def packet_handshake(spark: SparkSession, root: str) -> DataFrame:
    """TCP handshake time and packet counts per linked capture."""
    c = Campaign(spark, root)
    return fetch.packet_handshake(c.packets, c.linked_packets)


def route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whether the path to a server changed since the previous traceroute from the same node."""
    return traceroute.route_changes(Campaign(spark, root).traceroutes_with_hops)
