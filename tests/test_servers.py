"""Analyses of servers, paths and nodes by hand-worked rows. All measurements are made up."""

import datetime as dt

from pyspark.sql import functions as F

from cellmeter.plans import servers
from cellmeter.plans.campaign import Campaign

KEY = "target string, interface string, container_ts long, node_id int"
HOPS = "hops array<struct<hop: int, ip: string, rtt_us: array<int>>>"


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_server_turnover(spark):
    days = [dt.date(2017, 3, d) for d in (1, 2, 5)]
    answers = [("t", days[0], ["a", "b"]), ("t", days[0], ["b"]), ("t", days[1], ["b", "c"]), ("t", days[2], ["a", "d"]), ("t", days[2], []), ("T", days[1], ["a"]), ("u", days[0], None)]
    got = servers.server_turnover(spark.createDataFrame(answers, "target string, day date, ipv4 array<string>"))
    assert rows(got, "target", "day", "addresses", "first_seen", "gone") == [
        ("T", days[1], 1, 1, 0), ("t", days[0], 2, 2, 0), ("t", days[1], 2, 1, 1), ("t", days[2], 2, 1, 2),
    ]


def test_resolver_penalty_pairs_one_operator(spark):
    waits = [("t", "usb0", i, 7, resolver, operator, wait) for i, resolver, operator, wait in (
        (1, "default", "A", 10.0), (1, "pub1", "A", 30.0), (2, "default", "A", 20.0), (2, "pub1", "A", 20.0), (3, "default", "A", 1.0), (3, "pub1", "B", 1.0),
        (4, "default", None, 5.0), (4, "pub1", None, 6.0), (5, "pub1", "A", 99.0),
    )]
    got = servers.resolver_penalty(spark.createDataFrame(waits, KEY + ", resolver_name string, operator string, wait_ms double"))
    assert {tuple(r) for r in got.collect()} == {("A", "pub1", 2, 15.0, 25.0), (None, "pub1", 1, 5.0, 6.0)}


def test_server_probes_name_what_is_missing(spark, tmp_path):
    at, lookup = dt.datetime(2017, 3, 1), "\n; <<>> DiG 9.9 <<>> h\n;; ANSWER SECTION:\nh. 60 IN A 192.0.2.1\nh. 60 IN A 192.0.2.2\n\n;; Query time: 12 msec\n"
    ping = "192.0.2.1 : xmt/rcv/%loss = 1/1/0%, min/avg/max = {0}/{0}/{0}\n"
    trace = "traceroute to h (192.0.2.1), 30 hops max, 60 byte packets\n 1  10.0.0.1  1.0 ms\n 2  192.0.2.1  5.0 ms\n"
    files = [
        ("b", "dig_901_901_h_usb0_900_pub1_7_0.txt", lookup), ("b", "dig_902_902_h_usb0_900_default_7_0.txt", lookup),
        ("b", "fping_h_usb0_192.0.2.1_900_7.txt", ping.format(3)), ("a", "fping_h_usb0_192.0.2.1_900_7.txt", ping.format(4)), ("a", "fping_h_usb0_192.0.2.3_900_7.txt", "Failed\n"),
        ("b", "traceroute_910_912_h_usb0_192.0.2.1_900_7.txt", trace), ("b", "tcp_h_usb0_192.0.2.1_900_7.curl", "SomeMetrics:\ttime_total\t0.5\n"),
        ("b", "tls_h_usb0_192.0.2.3_900_7.curl", "SomeMetrics:\ttime_total\t0.7\n"),
    ]
    spark.createDataFrame([(s, f"results/{n}", c, at) for s, n, c in files], "source string, filename string, content string, uploaded_at timestamp").write.parquet(f"{tmp_path}/artifacts")
    lines = [("metadata_7_1.txt", i, f'{{"Timestamp": {ts}, "InterfaceName": "usb0", "Operator": "A", "DeviceMode": 4}}', at) for i, ts in enumerate((905, 950))]
    spark.createDataFrame(lines, "log_file string, line_no int, line string, uploaded_at timestamp").write.parquet(f"{tmp_path}/modem_log_lines")
    got = {r["ip"]: tuple(r)[5:] for r in servers.server_probes(spark, str(tmp_path)).collect()}
    assert got == {
        "192.0.2.1": (["default", "pub1"], 2, True, "A", "4", True, 4.0, 0.5, None, ["tls"]),
        "192.0.2.2": (["default", "pub1"], None, None, None, None, None, None, None, None, ["fping", "tcp", "tls", "traceroute"]),
        "192.0.2.3": ([], None, None, None, None, False, None, None, 0.7, ["tcp", "traceroute"]),
    }
    assert Campaign(spark, str(tmp_path)).names.where(F.col("ok")).count() == 7
