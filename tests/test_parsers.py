"""Golden tests of the extraction jobs on hand-written tool output (documentation addresses)."""

from conftest import artifacts

from cellmeter.operators import catalog as cat
from cellmeter.operators import dns, fetch, ping, traceroute

DIG = """
; <<>> DiG 9.11.0-P3 <<>> www.example.com @192.0.2.53 +noquestion +subnet=203.0.113.9/32
;; global options: +cmd
;; Got answer:
;; ->>HEADER<<- opcode: QUERY, status: NOERROR, id: 11
;; flags: qr rd ra; QUERY: 1, ANSWER: 3, AUTHORITY: 1, ADDITIONAL: 2

;; OPT PSEUDOSECTION:
; EDNS: version: 0, flags:; udp: 512
; CLIENT-SUBNET: 203.0.113.9/32/24
;; ANSWER SECTION:
www.example.com.   300  IN  CNAME  edge.example.net.
edge.example.net.  20   IN  A      198.51.100.7
edge.example.net.  20   IN  AAAA   2001:db8::7

;; AUTHORITY SECTION:
example.net.       60   IN  SOA    ns.example.net. admin.example.net. 1 2 3 4 5

;; ADDITIONAL SECTION:
ns.example.net.    90   IN  A      192.0.2.54

;; Query time: 41 msec
;; SERVER: 192.0.2.53#53(192.0.2.53)
;; WHEN: Thu Jan 01 00:16:40 UTC 1970
;; MSG SIZE  rcvd: 150

"""

TRACE = """[WARN] ignored
traceroute to 198.51.100.7 (198.51.100.7), 30 hops max, 60 byte packets
 1  192.0.2.1  1.001 ms  0.500 ms  0.750 ms
 2  * * *
 3  198.51.100.1  10.250 ms 198.51.100.2  11.500 ms 198.51.100.1  12.000 ms
 4  * 198.51.100.7  20.125 ms !H  21.000 ms
"""

FPING = """198.51.100.7 : [0], 84 bytes, 20.0 ms (20.0 avg, 0% loss)
198.51.100.7 : [1], 84 bytes, 99.0 ms (59.5 avg, 0% loss) [<- 192.0.2.9]
198.51.100.7 : [3], 84 bytes, 31.0 ms (50.0 avg, 25% loss)
198.51.100.7 : [3], 84 bytes, 77.0 ms (50.0 avg, 25% loss)

198.51.100.7 : xmt/rcv/%loss = 4/3/25%, min/avg/max = 20.0/50.0/99.0
"""

TRAILER = ("progress text\nSomeMetrics:\thttp_code\t200\thttp_connect\t000\tlocal_ip\t192.0.2.100\tlocal_port\t40000\t"
           "num_redirects\t0\tsize_download\t1150\tspeed_download\t4600.000\ttime_appconnect\t0.180\t"
           "time_connect\t0.050\ttime_namelookup\t0.000\ttime_pretransfer\t0.181\ttime_redirect\t0.000\t"
           "time_starttransfer\t0.240\ttime_total\t0.250\tssl_verify_result\t0\t\n")


def files(spark, rows):
    return cat.catalog_artifacts(artifacts(spark, rows))


def test_dns_lookup_records_and_answers(spark):
    base = "results/dig_1000_1001_www.example.com_usb0_900_{r}_7_1.txt"
    variants = {
        "google": DIG,
        "doflag": DIG.replace("flags:; udp", "flags: do; udp"),
        "coflag": DIG.replace("flags:; udp", "flags: co; udp"),
        "noopt": DIG.replace("; EDNS: version: 0, flags:; udp: 512\n", "").replace("; CLIENT-SUBNET: 203.0.113.9/32/24\n", ""),
        "noat": DIG.replace(" @192.0.2.53", ""),
        "nofooter": DIG.split(";; Query time")[0],
    }
    f = files(spark, [("7/a.tar.gz", base.format(r=k), v) for k, v in variants.items()])
    lk = dns.dns_lookups(f).cache()
    by = {r["resolver_name"]: r for r in lk.collect()}
    assert "nofooter" not in by
    g = by["google"]
    assert (g.dig_version, g.resolver_ip, g.client_subnet, g.edns, g.protocol, g.accepted_size, g.subnet_echoed,
            g.dnssec, g.query_time_ms, g.server, g.msg_size) == (
        "9.11.0", "192.0.2.53", "203.0.113.9", 0, "udp", 512, True, "error", 41, "192.0.2.53#53(192.0.2.53)", 150)
    assert by["doflag"].dnssec == "yes" and by["coflag"].dnssec == "no"
    n = by["noopt"]
    assert (n.dnssec, n.edns, n.accepted_size, n.protocol, n.subnet_echoed) == ("N/A", -1, -1, None, False)
    assert by["noat"].resolver_ip is None

    recs = [r for r in dns.dns_records(lk).collect() if "_google_" in r["name_file"]]
    recs.sort(key=lambda r: r["pos"])
    assert [r["section"] for r in recs] == ["ans", "ans", "ans", "auth", "add"]
    assert recs[3]["value"] == "ns.example.net." and recs[3]["record_type"] == "SOA"
    ans = [r for r in dns.answer_addresses(lk).collect() if "_google_" in r["name_file"]][0]
    assert ans["ipv4"] == ["198.51.100.7"] and ans["ipv6"] == ["2001:db8::7"]
    servers = dns.server_addresses(dns.answer_addresses(lk)).collect()
    assert {r["ip"] for r in servers} == {"198.51.100.7"}
    chains = {r["name_file"]: r for r in dns.cname_chains(lk).collect()}
    c = [v for k, v in chains.items() if "_google_" in k][0]
    assert (c.depth, c.final_name, c.addresses) == (1, "edge.example.net.", 1)


def test_cname_loop_stops(spark):
    body = DIG.replace("edge.example.net.  20   IN  A      198.51.100.7\n",
                       "edge.example.net.  20   IN  CNAME  WWW.example.com.\n")
    f = files(spark, [("7/a.tar.gz", "results/dig_1000_1001_www.example.com_usb0_900_x_7_1.txt", body)])
    r = dns.cname_chains(dns.dns_lookups(f)).collect()[0]
    assert (r.depth, r.final_name, r.addresses) == (1, "edge.example.net.", 0)


def test_traceroute_hops(spark):
    name = "results/traceroute_1002_1012_www.example.com_usb0_198.51.100.7_900_7.txt"
    named = TRACE.replace(" 1  192.0.2.1  1.001 ms", " 1  gw.example.net (192.0.2.1)  1.001 ms")
    odd = TRACE + "\n 5  stray 198.51.100.9 x 2.5 ms\n\n 6  3.0 ms\n"
    f = files(spark, [
        ("7/a.tar.gz", name, TRACE),
        ("7/a.tar.gz", name.replace("1002_1012", "1003_1013"), named),
        ("7/a.tar.gz", name.replace("1002_1012", "1004_1014"), odd),
        ("7/a.tar.gz", name.replace("1002_1012", "1005_1015"), "traceroute: Name or service not known\n"),
        ("7/a.tar.gz", name.replace("1002_1012", "1006_1016"), "ERROR: something\n"),
    ])
    runs = traceroute.traceroutes(f).cache()
    assert runs.count() == 3
    r = {x["name"]: x for x in runs.collect()}[name[len("results/"):]]
    assert (r.max_hops, r.probe_size, r.protocol) == (30, 60, "NA")
    hops = {(h["name"][:15], h["hop"], h["ip"]): (h["rtt_us"], h["annotations"])
            for h in traceroute.traceroute_hops(runs, named=True).collect()}
    base = "traceroute_1002"
    assert hops[(base, 1, "192.0.2.1")] == ([1000, 500, 750], ["0", "0", "0"])
    assert hops[(base, 3, "198.51.100.1")] == ([10250, 12000], ["0", "0"])
    assert hops[(base, 3, "198.51.100.2")] == ([11500], ["0"])
    assert hops[(base, 4, "198.51.100.7")] == ([20125, 21000], ["!H", "0"])
    assert not any(k[0] == base and k[1] == 2 for k in hops)
    assert hops[("traceroute_1003", 1, "192.0.2.1")] == ([1000, 500, 750], ["0", "0", "0"])
    assert hops[("traceroute_1004", 5, "198.51.100.9")] == ([2500], ["0"])
    assert not any(k[0] == "traceroute_1004" and k[1] == 6 for k in hops)
    s = traceroute.traceroute_path_summary(traceroute.with_hops(runs)).collect()
    s = {x["name"][:15]: x for x in s}[base]
    assert (s.last_hop, s.reached, s.dst_min_rtt_us, s.responders) == (4, True, 20125, 4)


def test_pings_and_probes(spark):
    name = "results/fping_www.example.com_usb0_198.51.100.7_900_7.txt"
    f = files(spark, [
        ("7/a.tar.gz", name, FPING),
        ("7/a.tar.gz", name.replace("_900_", "_901_"), "Failed\n"),
        ("7/a.tar.gz", name.replace("_900_", "_902_"), ""),
    ])
    p = ping.pings(f).cache()
    by = {r["container_ts"]: r for r in p.collect()}
    assert set(by) == {900, 901}
    ok = by[900]
    assert (ok.successful, ok.sent, ok.received, ok.loss_pct, ok.min_rtt_ms, ok.avg_rtt_ms, ok.max_rtt_ms) == (
        True, 4, 3, 25.0, 20.0, 50.0, 99.0)
    assert by[901].successful is False and by[901].sent is None
    probes = sorted((r["probe_no"], r["rtt_ms"]) for r in ping.ping_probes(p).collect())
    assert probes == [(0, 20.0), (3, 31.0)]


def test_fetch_trailer(spark):
    name = "results/tls_www.example.com_usb0_198.51.100.7_900_7.curl"
    odd = TRAILER.replace("192.0.2.100", "2001:db8::1").replace("0.250", "0,250").replace("\tlocal_port\t40000", "")
    f = files(spark, [
        ("7/a.tar.gz", name, TRAILER),
        ("7/a.tar.gz", name.replace("_900_", "_901_"), odd),
        ("7/a.tar.gz", name.replace("_900_", "_902_"), "progress only\n"),
    ])
    rows = {r["container_ts"]: r for r in fetch.fetches(f).collect()}
    assert set(rows) == {900, 901}
    a = rows[900]
    assert (a.http_code, a.http_connect, a.local_ip, a.local_port, a.size_download, a.time_total, a.protocol) == (
        200, 0, "192.0.2.100", 40000, 1150, 0.25, "tls")
    b = rows[901]
    assert (b.local_ip, b.local_port, b.time_total) == (None, None, None)


def test_packet_export_typing(spark):
    fields = ["1", "1000.5", "74", "74", "6", "192.0.2.100", "40000", "198.51.100.7", "443", "0", "0", "0",
              "0", "0", "0", "0", "0", "1", "0", "0", "1", "2", "", "", "/a,b", "TLSv1.2", "0x0303,0x0303", "22,20",
              "70,1"]
    line = "\t".join(fields)
    ex = spark.createDataFrame(
        [("tls_x_usb0_198.51.100.7_900_7.csv", 1, line), ("tls_x_usb0_198.51.100.7_900_7.csv", 2, line),
         ("tls_x_usb0_198.51.100.7_900_7.csv", 3, "2\t1000.6" + "\t" * 27)],
        "filename string, line_no int, line string")
    rows = {r["frame_number"]: r for r in fetch.fetch_packets(ex).collect()}
    assert set(rows) == {1, 2}
    r = rows[1]
    assert (r.tcp_flags_ack, r.tcp_flags_syn, r.tcp_flags_fin, r.ssl_record_version, r.ssl_record_content_type,
            r.ssl_record_length, r.http_request_uri, r.tcp_analysis_ack_rtt) == (
        True, True, None, "0x0303", 22, 70, "/a,b", None)
    split = fetch.read_packet_exports(ex).collect()
    assert {x["n_fields"] for x in split} == {29}
