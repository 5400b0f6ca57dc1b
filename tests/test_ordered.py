"""Ordered lookups checked against brute-force computations on generated rows."""

import numpy as np
import pandas as pd

from cellmeter.operators import context as ctx
from cellmeter.operators import fleet


def _samples(seed=1, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        node = int(rng.integers(0, 3))
        # Node 0 is hot: most of the rows, spread over many hours.
        if rng.random() < 0.6:
            node = 0
        iface = "usb" + str(int(rng.integers(0, 2)))
        ts = float(round(rng.uniform(0, 40000), 3))
        st = int(rng.integers(0, 2))
        rows.append((node, iface, ts, "10.0.0." + str(st), 99901, None if st else "Op", 5, 3))
    df = pd.DataFrame(rows, columns=["node_id", "interface_name", "ts", "ip_address", "imsi_mccmnc", "operator",
                                     "device_mode", "device_state"])
    return df.drop_duplicates(["node_id", "interface_name", "ts"])


SCHEMA = ("node_id int, interface_name string, ts double, ip_address string, imsi_mccmnc int, operator string, "
          "device_mode int, device_state int")


def test_bracket_matches_brute_force(spark):
    s = _samples()
    rng = np.random.default_rng(2)
    runs = []
    for i in range(200):
        start = int(rng.integers(-100, 40100))
        runs.append((f"r{i}", "traceroute", int(rng.integers(0, 4)), "usb" + str(int(rng.integers(0, 3))),
                     start, start + int(rng.integers(0, 60))))
    rdf = spark.createDataFrame(runs, "name string, kind string, node_id int, interface string, start_ts bigint, end_ts bigint")
    sdf = spark.createDataFrame(s, SCHEMA)
    for bucket in (50, 3600, 10 ** 6):
        got = {r["name"]: (r["before"] and r["before"]["ts"], r["within"] and r["within"]["ts"],
                           r["after"] and r["after"]["ts"])
               for r in ctx.bracket_runs(rdf, sdf, bucket_s=bucket).collect()}
        for name, _k, node, iface, start, end in runs:
            mine = s[(s.node_id == node) & (s.interface_name == iface)].ts
            b = mine[mine <= start].max() if (mine <= start).any() else None
            w = mine[(mine >= start) & (mine <= end)].min() if ((mine >= start) & (mine <= end)).any() else None
            a = mine[mine >= end].min() if (mine >= end).any() else None
            assert got[name] == (b, w, a), (bucket, name)


def test_stale_feeds_matches_brute_force(spark):
    s = _samples(seed=3, n=120)
    sdf = spark.createDataFrame(s, SCHEMA)
    got = sorted((r[0], r[1], r[2]) for r in fleet.stale_feeds(sdf, bucket_s=700).collect())
    want = []
    as_of = s.ts.max()
    for node, g in s.groupby("node_id"):
        t = sorted(set(g.ts))
        want += [(node, a, b) for a, b in zip(t, t[1:]) if b - a > 600]
        if as_of - t[-1] > 600:
            want.append((node, t[-1], None))
    assert got == sorted(want, key=lambda x: (x[0], x[1], x[2] if x[2] is not None else -1))


def test_state_intervals_match_brute_force(spark):
    s = _samples(seed=4, n=300)
    sdf = spark.createDataFrame(s, SCHEMA)
    got = sorted((r["node_id"], r["interface_name"], r["start_ts"], r["end_ts"], r["samples"])
                 for r in fleet.modem_state_intervals(sdf, bucket_s=900).collect())
    want = []
    for (node, iface), g in s.sort_values("ts").groupby(["node_id", "interface_name"]):
        cur = None
        for row in g.itertuples():
            state = (row.ip_address, row.operator)
            if cur and cur[4] == state and row.ts - cur[1] <= 300:
                cur = (cur[0], row.ts, cur[2] + 1, cur[3], state)
            else:
                if cur:
                    want.append((node, iface, cur[0], cur[1], cur[2]))
                cur = (row.ts, row.ts, 1, None, state)
        want.append((node, iface, cur[0], cur[1], cur[2]))
    assert got == sorted(want)
