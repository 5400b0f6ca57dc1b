"""Streams give the batch result: telemetry landed in arrival-order slices, with a restart per slice."""

import datetime as dt

from pyspark.sql import functions as F


def _land_in_slices(spark, df, ts_col, landing, run, k=3):
    lo, hi = df.select(F.min(ts_col), F.max(ts_col)).first()
    step = (hi - lo) / k
    for i in range(k):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col(ts_col) > a) if i else (F.col(ts_col) >= a)
        part = df.where(cond & ((F.col(ts_col) <= b) if i < k - 1 else F.lit(True)))
        part.write.parquet(f"{landing}/s{i:04d}")
        run()


def test_route_changes(spark):
    from cellmeter.operators.traceroute import route_changes

    hop = "struct<hop:int,ip:string,rtt_us:array<int>,annotations:array<string>>"
    rows = [
        ("a", 1, "usb0", "198.51.100.7", 100, [(1, "192.0.2.1", [1], ["0"]), (2, "192.0.2.9", [1], ["0"])]),
        ("b", 1, "usb0", "198.51.100.7", 200, [(1, "192.0.2.1", [1], ["0"]), (2, "192.0.2.9", [1], ["0"]),
                                               (2, "192.0.2.2", [1], ["0"])]),
        ("c", 1, "usb0", "198.51.100.7", 90000, [(1, "192.0.2.1", [1], ["0"]), (2, "192.0.2.2", [1], ["0"])]),
        ("d", 1, "usb0", "198.51.100.7", 90000, [(1, "192.0.2.3", [1], ["0"])]),
        ("e", 2, "usb0", "198.51.100.7", 50, []),
    ]
    df = spark.createDataFrame(rows, f"name string, node_id int, interface string, dst_ip string, start_ts bigint, "
                                     f"hops array<{hop}>")
    got = {r["name"]: (r["previous_name"], r["changed"]) for r in route_changes(df, bucket_s=1000).collect()}
    assert got == {"b": ("a", True), "c": ("b", False), "d": ("c", True)}
