"""Labelled tables are written without reading the telemetry again for each of them."""

from pyspark.sql import functions as F

from cellmeter.plans import labels
from cellmeter.plans.campaign import Campaign
from conftest import artifacts

TRACE = "traceroute to 198.51.100.7 (198.51.100.7), 30 hops max, 60 byte packets\n 1  192.0.2.1  1.0 ms\n"


def test_telemetry_is_read_once_for_all_tables(spark):
    files = artifacts(spark, [
        ("a", "results/traceroute_1000_1010_h.example_usb0_198.51.100.7_900_1.txt", TRACE),
        ("a", "results/fping_h.example_usb0_198.51.100.7_900_1.txt", "198.51.100.7 : [0], 84 bytes, 10.0 ms (10.0 avg, 0% loss)\n"),
    ])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(1, "usb0", t, "192.0.2.100", 99901, "Example", 5, 3) for t in (990.0, 1040.0)]
    columns = "node_id int, interface_name string, ts double, ip_address string, imsi_mccmnc int, operator string, device_mode int, device_state int"
    samples = spark.createDataFrame(rows, columns).mapInPandas(counted, columns)
    c = Campaign(spark, "unused", samples=samples, artifacts=files).keep_files().keep_labels()
    tables = labels.label_tables(c)
    assert [tables[t].where(F.col("context_ok")).count() for t in ("dns_lookups", "traceroutes", "pings", "fetches")] == [0, 1, 1, 0]
    assert read.value == len(rows)
    c.release()
