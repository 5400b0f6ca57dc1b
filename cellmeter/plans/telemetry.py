"""Telemetry jobs: modem log lines and bus messages to samples, and per-node views of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import fleet
from cellmeter.operators import telemetry as tel
from cellmeter.plans.campaign import Campaign

SAMPLE_OUTPUT = [
    "node_id", "interface_name", "ts", "internal_interface", "ip_address", "internal_ip_address",
    "imsi_mccmnc", "nw_mccmnc", "operator", "device_mode", "device_state", "rssi", "sequence_number",
]


def read_modem_logs(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry lines that are JSON objects, with the node id from the log name."""
    return tel.read_modem_logs(Campaign(spark, root).log_lines).select("node_id", "log_file", "line_no", "line")


def modem_samples(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples, one per (node_id, interface_name, ts), first line winning."""
    return Campaign(spark, root).samples.select(*SAMPLE_OUTPUT)


def telemetry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry lines that cannot become samples, with the reason."""
    return tel.telemetry_rejects(Campaign(spark, root).log_lines)


def dedupe_modem_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys seen more than once, with copy count, disagreement and the winner."""
    return tel.dedupe_modem_samples(Campaign(spark, root).log_lines)


def decode_modem_messages(spark: SparkSession, root: str) -> DataFrame:
    """Modem messages from the node message bus as samples of usb interfaces."""
    return tel.decode_modem_messages(Campaign(spark, root).table("bus_messages")).select(
        "msg_id", "node_id", "ts", "interface_name", "operator", "ip_address", "device_mode"
    )


def interface_topology(spark: SparkSession, root: str) -> DataFrame:
    """Latest modem state per node and container-side interface."""
    return fleet.interface_topology(Campaign(spark, root).samples)


def preferred_modem_address(spark: SparkSession, root: str, operator_part: str = "Mobil") -> DataFrame:
    """Latest internal modem address per node for operators matching `operator_part`."""
    return fleet.preferred_modem_address(Campaign(spark, root).samples, operator_part=operator_part)


def rank_interfaces(spark: SparkSession, root: str) -> DataFrame:
    """Per node, its interfaces ranked by network preference."""
    return fleet.rank_interfaces(Campaign(spark, root).samples)


def segment_modem_log(spark: SparkSession, root: str) -> DataFrame:
    """Sample counts per aligned twelve-hour segment, node and interface."""
    return fleet.segment_modem_log(Campaign(spark, root).samples)


def signal_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily signal summary per node, interface and operator."""
    return fleet.signal_quality_daily(Campaign(spark, root).samples)


def stale_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Periods of more than ten minutes without telemetry from a node."""
    return fleet.stale_feeds(Campaign(spark, root).samples)


def modem_state_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an interface kept one modem state."""
    return fleet.modem_state_intervals(Campaign(spark, root).samples).select(
        "node_id", "interface_name", "start_ts", "end_ts", "samples", "operator", "device_mode", "ip_address"
    )
