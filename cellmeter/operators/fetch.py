"""HTTP/TLS fetches and their packet captures.

A fetch log ends with a tab-separated ``SomeMetrics:`` trailer of
key/value pairs.  A capture is exported as tab-separated text, one frame per
line, with 29 fields in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import first_line_matching, first_of_list, nullif_empty
from cellmeter.operators.catalog import name_stem, usable

TRAILER = "SomeMetrics:"
INT_METRICS = ("http_code", "http_connect", "local_port", "num_redirects", "size_download", "ssl_verify_result")
DOUBLE_METRICS = (
    "speed_download",
    "time_appconnect",
    "time_connect",
    "time_namelookup",
    "time_pretransfer",
    "time_redirect",
    "time_starttransfer",
    "time_total",
)
PLAIN_NUMBER = r"^[0-9.]*[0-9][0-9.]*$"

# The 29 exported packet fields in file order, with their types.
PACKET_FIELDS = [
    ("frame_number", "int"),
    ("frame_time_epoch", "double"),
    ("frame_len", "int"),
    ("frame_cap_len", "int"),
    ("ip_proto", "int"),
    ("ip_src", "string"),
    ("tcp_srcport", "int"),
    ("ip_dst", "string"),
    ("tcp_dstport", "int"),
    ("tcp_stream", "int"),
    ("tcp_seq", "bigint"),
    ("tcp_ack", "bigint"),
    ("tcp_flags_res", "boolean"),
    ("tcp_flags_ns", "boolean"),
    ("tcp_flags_cwr", "boolean"),
    ("tcp_flags_ecn", "boolean"),
    ("tcp_flags_urg", "boolean"),
    ("tcp_flags_ack", "boolean"),
    ("tcp_flags_push", "boolean"),
    ("tcp_flags_reset", "boolean"),
    ("tcp_flags_syn", "boolean"),
    ("tcp_flags_fin", "boolean"),
    ("tcp_analysis_acks_frame", "int"),
    ("tcp_analysis_ack_rtt", "double"),
    ("http_request_uri", "string"),
    ("col_protocol", "string"),
    ("ssl_record_version", "string"),
    ("ssl_record_content_type", "int"),
    ("ssl_record_length", "int"),
]
PACKET_COLUMNS = [n for n, _ in PACKET_FIELDS]


def trailer(content: Column) -> Column:
    """The first line starting with the metrics marker, NULL if absent."""
    return first_line_matching(F.split(content, "\n"), lambda l: l.startswith(TRAILER))


def metric(trailer_tokens: Column, key: str) -> Column:
    """Value right after the key's first occurrence, kept only if plain digits and dots."""
    pos = F.array_position(trailer_tokens, key)
    v = F.when(pos > 0, F.get(trailer_tokens, pos.cast("int")))
    return F.when(v.rlike(PLAIN_NUMBER), v)


def fetches(files: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """One row per fetch log with a trailer, with its fifteen metrics."""
    # The generator makes Spark look for the trailer once, not for every metric.
    t = F.explode(F.array(F.split(trailer(F.col("content")), "\t")))
    df = usable(files.where(F.col("ok") & F.col("kind").isin("tcp", "tls")).withColumn("_t", t), F.col("_t").isNotNull(), keep_rejected)
    df = df.withColumn("protocol", F.col("kind"))
    df = df.withColumn("local_ip", metric(F.col("_t"), "local_ip"))
    for k in INT_METRICS:
        df = df.withColumn(k, metric(F.col("_t"), k).try_cast("int"))
    for k in DOUBLE_METRICS:
        df = df.withColumn(k, metric(F.col("_t"), k).try_cast("double"))
    return df.drop("_t")


def read_packet_exports(exports: DataFrame) -> DataFrame:
    """Split each export line on every tab; no quoting, empty fields kept."""
    return exports.select(
        name_stem(F.col("filename")).alias("stem"),
        "filename",
        "line_no",
        F.split(F.col("line"), "\t", -1).alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def _typed(field: Column, name: str, typ: str) -> Column:
    if name == "http_request_uri":
        return nullif_empty(field)
    v = first_of_list(field)
    if typ == "boolean":
        return F.when(v == "1", True).when(v == "0", False)
    if typ == "string":
        return v
    return v.try_cast(typ)


def fetch_packets(exports: DataFrame) -> DataFrame:
    """One typed row per (capture, frame number); a repeated frame keeps its lowest line.

    The de-duplication groups on (stem, frame_number) with map-side
    combining, so a very long capture spreads over many tasks.
    """
    split = read_packet_exports(exports)
    typed = split.select(
        "stem",
        "line_no",
        *[_typed(F.get(F.col("fields"), i), n, t).alias(n) for i, (n, t) in enumerate(PACKET_FIELDS)],
    )
    rest = [c for c in PACKET_COLUMNS if c != "frame_number"]
    return (
        typed.groupBy("stem", "frame_number")
        .agg(F.min_by(F.struct("line_no", *rest), F.col("line_no")).alias("p"))
        .select("stem", "frame_number", *[F.col("p." + c).alias(c) for c in ["line_no"] + rest])
    )


def link_packets(packets: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Captures attached to the fetch with the same stem; each side is reduced before the join."""
    per = packets.groupBy("stem").agg(
        F.count(F.lit(1)).cast("int").alias("packets"),
        F.min("frame_time_epoch").alias("first_frame_time"),
        F.max("frame_time_epoch").alias("last_frame_time"),
    )
    f = fetch_runs.select(name_stem(F.col("name")).alias("stem"), "protocol", "node_id", "interface")
    return per.join(f, "stem")


def packet_handshake(packets: DataFrame, linked: DataFrame) -> DataFrame:
    """Per linked capture: packets, bytes and the SYN to SYN-ACK time."""
    p = packets.join(linked.select("stem"), "stem", "left_semi")
    syn = F.min(F.when(F.col("tcp_flags_syn") & ~F.col("tcp_flags_ack"), F.col("frame_time_epoch")))
    synack = F.min(F.when(F.col("tcp_flags_syn") & F.col("tcp_flags_ack"), F.col("frame_time_epoch")))
    return p.groupBy("stem").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("frame_len").cast("bigint").alias("bytes"),
        (synack - syn).alias("handshake_s"),
    )
