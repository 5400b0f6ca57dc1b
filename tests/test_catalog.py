from conftest import artifacts

from cellmeter.operators import catalog as cat


def test_keys_by_kind(spark):
    a = artifacts(spark, [
        ("7/usb0_1.tar.gz", "results/dig_1000_1001_www.example.com_usb0_900_pubdns1_7_1.txt", "x"),
        ("7/usb0_1.tar.gz", "results/traceroute_1002_1012_www.example.com_usb0_198.51.100.7_900_7.txt", "x"),
        ("7/usb0_1.tar.gz", "results/fping_www.example.com_usb0_198.51.100.7_900_7.txt", "x"),
        ("7/usb0_1.tar.gz", "results/tls_invenio_tracking_x.example_usb0_198.51.100.7_900_7.curl", "x"),
        ("7/usb0_1.tar.gz", "results/tcp_img_bad.example_usb0_198.51.100.7_900_7.curl", "x"),
        ("7/usb0_1.tar.gz", "results/fping_www.example.com_usb0_198.51.100.7_9x0_7.txt", "x"),
        ("7/usb0_1.tar.gz", "results/notes_a_b.txt", "x"),
    ])
    rows = {r["name"]: r for r in cat.catalog_artifacts(a).collect()}
    d = rows["dig_1000_1001_www.example.com_usb0_900_pubdns1_7_1.txt"]
    assert (d.kind, d.ok, d.start_ts, d.end_ts, d.target, d.container_ts, d.resolver_name, d.node_id,
            d.subnet_requested) == ("dig", True, 1000, 1001, "www.example.com", 900, "pubdns1", 7, True)
    t = rows["traceroute_1002_1012_www.example.com_usb0_198.51.100.7_900_7.txt"]
    assert (t.dst_ip, t.start_ts, t.end_ts, t.subnet_requested) == ("198.51.100.7", 1002, 1012, None)
    tls = rows["tls_invenio_tracking_x.example_usb0_198.51.100.7_900_7.curl"]
    assert tls.ok and tls.target == "invenio.tracking.x.example"
    for bad in ("tcp_img_bad.example_usb0_198.51.100.7_900_7.curl", "fping_www.example.com_usb0_198.51.100.7_9x0_7.txt"):
        assert rows[bad].ok is False and rows[bad].target is None and rows[bad].node_id is None
    assert rows["notes_a_b.txt"].kind is None and rows["notes_a_b.txt"].ok is False


def test_copies_collapse_and_first_nonempty_wins(spark):
    import datetime as dt

    n = "results/fping_www.example.com_usb0_198.51.100.7_900_7.txt"
    a = artifacts(spark, [
        ("7/a.tar.gz", n, "", dt.datetime(2017, 3, 1)),
        ("7/a.tar.gz", n, "", dt.datetime(2017, 3, 1)),
        ("7/b.tar.gz", n, "second", dt.datetime(2017, 3, 3)),
        ("7/c.tar.gz", n, "first", dt.datetime(2017, 3, 2)),
    ])
    r = cat.catalog_artifacts(a).collect()
    assert len(r) == 1 and r[0]["content"] == "first" and r[0]["all_empty"] is False


def test_experiments_exist_without_parsable_files(spark):
    a = artifacts(spark, [
        ("7/a.tar.gz", "results/fping_h.example_usb0_198.51.100.7_900_7.txt", ""),
        ("7/a.tar.gz", "results/tcp_h.example_usb0_198.51.100.7_900_7.curl", "garbage"),
        ("7/a.tar.gz", "results/tls_h.example_usb0_198.51.100.7_900_7.curl", "garbage"),
    ])
    e = cat.experiments(cat.catalog_artifacts(a)).collect()
    assert len(e) == 1 and e[0]["files"] == 3 and e[0]["kinds"] == ["fping", "tcp", "tls"]


def test_ids_stable_and_distinct(spark):
    a = artifacts(spark, [
        ("7/a.tar.gz", "results/fping_h.example_usb0_198.51.100.7_900_7.txt", "x"),
        ("7/b.tar.gz", "results/tcp_h.example_usb0_198.51.100.7_900_7.curl", "x"),
        ("7/b.tar.gz", "results/tcp_h.example_usb0_198.51.100.7_901_7.curl", "x"),
    ])
    ids = {r["name"]: r for r in cat.measurement_ids(cat.catalog_artifacts(a)).collect()}
    f, t, t2 = (ids[k] for k in sorted(ids))
    assert f.experiment_id == t.experiment_id != t2.experiment_id
    assert len({f.measurement_id, t.measurement_id, t2.measurement_id}) == 3
