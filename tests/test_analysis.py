"""Analysis of DNS answers and packet captures, with results worked out by hand. All rows are made up."""

import pytest

from cellmeter.operators import dns, fetch, temporal

KEY = "target string, interface string, container_ts long, node_id int"


@pytest.fixture(scope="module")
def answers(spark):
    rows = [
        ("a.org", "usb0", 1, 7, "default", ["1.1.1.1", "1.1.1.1", "2.2.2.2"]),
        ("a.org", "usb0", 1, 7, "pubdns1", ["2.2.2.2", "3.3.3.3"]),
        ("a.org", "usb0", 1, 7, "pubdns2", ["2.2.2.2"]),
        ("a.org", "usb0", 2, 7, "default", ["4.4.4.4"]),
        ("b.org", "usb0", 1, 7, "default", []),
        ("b.org", "usb0", 1, 7, "pubdns1", ["5.5.5.5"]),
    ]
    return spark.createDataFrame(rows, KEY + ", resolver_name string, ipv4 array<string>")


def test_resolver_agreement(answers):
    got = {(r["target"], r["container_ts"]): (r["resolvers"], r["common"], r["union_size"]) for r in dns.resolver_agreement(answers).collect()}
    # The second experiment of a.org has one lookup only, so there is nothing to compare.
    assert got == {("a.org", 1): (3, 1, 3), ("b.org", 1): (2, 0, 1)}


def test_distinct_servers(answers):
    got = {tuple(r) for r in dns.distinct_servers_per_target(answers).collect()}
    assert got == {
        ("a.org", "default", 3), ("a.org", "pubdns1", 2), ("a.org", "pubdns2", 1), ("a.org", "all", 4),
        ("b.org", "pubdns1", 1), ("b.org", "all", 1),
    }


def test_distinct_servers_of_large_groups_are_close(spark):
    many = spark.range(60_000).selectExpr("concat('t', id % 3) target", "'default' resolver_name", "array(cast(id as string), cast(id as string)) ipv4")
    for r in dns.distinct_servers_per_target(many).collect():
        assert abs(r["servers"] - 20_000) < 0.05 * 20_000


def test_subnet_support(spark):
    rows = [("default", True, True, "yes"), ("default", True, False, "no"), ("default", False, True, "N/A"), ("pubdns1", None, False, "error")]
    lookups = spark.createDataFrame(rows, "resolver_name string, subnet_requested boolean, subnet_echoed boolean, dnssec string")
    got = {r["resolver_name"]: tuple(r)[1:] for r in dns.subnet_support_by_resolver(lookups).collect()}
    # An echo counts only where a subnet was asked for.
    assert got == {"default": (3, 2, 1, 0, 1, 1, 1), "pubdns1": (1, 0, 0, 1, 0, 0, 0)}


def test_captures_meet_their_fetch(spark):
    frames = [
        ("tcp_x", 10.0, 60, True, False), ("tcp_x", 10.25, 60, True, True), ("tcp_x", 10.5, 40, False, True), ("tcp_x", 12.0, 60, True, True),
        ("tls_y", 5.0, 70, True, False),
        ("tcp_orphan", 1.0, 99, True, False),
    ]
    packets = spark.createDataFrame(
        [(i, *f) for i, f in enumerate(frames)],
        "frame_number int, stem string, frame_time_epoch double, frame_len int, tcp_flags_syn boolean, tcp_flags_ack boolean",
    )
    fetches = spark.createDataFrame(
        [("tcp_x.curl", "tcp", 7, "usb0"), ("tls_y.curl", "tls", 7, "usb1"), ("tcp_none.curl", "tcp", 7, "usb0")],
        "name string, protocol string, node_id int, interface string",
    )
    linked = fetch.link_packets(packets, fetches)
    got = {r["stem"]: (r["packets"], r["first_frame_time"], r["last_frame_time"], r["protocol"]) for r in linked.collect()}
    assert got == {"tcp_x": (4, 10.0, 12.0, "tcp"), "tls_y": (1, 5.0, 5.0, "tls")}
    shaken = {r["stem"]: tuple(r)[1:] for r in fetch.packet_handshake(packets, linked).collect()}
    assert shaken == {"tcp_x": (4, 220, 0.25), "tls_y": (1, 70, None)}


def test_nearest_in_second(spark):
    left = spark.createDataFrame([("a", 1, 10.5), ("b", 1, 12.0), ("c", 2, 10.5), ("d", 1, None)], "id string, node int, t double")
    right = spark.createDataFrame([(1, 10.49), (1, 10.75), (1, 11.25), (1, 11.75), (1, 12.25), (1, None)], "node int, ts double")
    got = temporal.nearest_in_second(left, right, left_keys=["node"], right_keys=["node"], left_ts="t", right_ts="ts", left_id=["id"])
    # 10.5 rounds to 11, so the closer 10.49 is of another second; of two equally close, the earlier one counts.
    assert {tuple(r) for r in got.collect()} == {("a", 10.75, 0.25), ("b", 11.75, 0.25)}
