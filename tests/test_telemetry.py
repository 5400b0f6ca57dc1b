"""Telemetry decoding on hand-written modem lines (made-up devices and operators)."""

from cellmeter.operators import telemetry as tel

LINE = ('{"DataId":"META.DEVICE.MODEM","DataVersion":2,"Timestamp":990.25,"InterfaceName":"usb0",'
        '"InternalInterface":"op0","IPAddress":"192.0.2.100","IMSIMCCMNC":"99901",'
        '"Operator":"Example Mobile Network Ltd","DeviceMode":5,"DeviceState":3,"RSSI":-71}')


def lines(spark, rows):
    import datetime as dt

    return spark.createDataFrame([(f, n, l, dt.datetime(2017, 3, 1, 0, 0, n)) for f, n, l in rows],
                                 "log_file string, line_no int, line string, uploaded_at timestamp")


def test_samples_rejects_and_duplicates(spark):
    later = LINE.replace('"RSSI":-71', '"RSSI":-99')
    df = lines(spark, [
        ("metadata_7_800.txt", 1, LINE),
        ("metadata_7_800.txt", 2, LINE[:40]),
        ("metadata_7_800.txt", 3, ""),
        ("metadata_7_800.txt", 4, later),
        ("metadata_7_800.txt", 5, LINE.replace('"Operator"', '"operator":"x","Operator"').replace("990.25", "991")),
        ("metadata_7_800.txt", 6, LINE.replace('"Timestamp":990.25,', "").replace("usb0", "usb1")),
        ("metadata_7_800.txt", 7, LINE.replace("990.25", "992").replace('"RSSI":-71', '"RSSI":-71,"NewKey":1')),
        ("metadata_7_790.txt", 9, LINE.replace("990.25", "993").replace('"DeviceMode":5', '"DeviceMode":null')),
    ])
    s = {r["ts"]: r for r in tel.modem_samples(df).collect()}
    assert set(s) == {990.25, 992.0, 993.0}
    r = s[990.25]
    assert (r.node_id, r.imsi_mccmnc, r.operator, r.rssi, r.log_file, r.line_no) == (
        7, 99901, "Example Mobile Netwo", -71, "metadata_7_800.txt", 1)
    assert s[993.0].device_mode is None
    rej = {r["line_no"]: r["reason"] for r in tel.telemetry_rejects(df).collect()}
    assert rej == {2: "json", 3: "json", 5: "case", 6: "key"}
    d = tel.dedupe_modem_samples(df).collect()
    assert len(d) == 1 and d[0]["copies"] == 2 and d[0]["conflicting"] is True and d[0]["kept_line"] == 1
    assert {r["line_no"] for r in tel.read_modem_logs(df).collect()} == {1, 4, 5, 6, 7, 9}


def test_bus_messages(spark):
    msgs = spark.createDataFrame([
        (1, 7, "META.DEVICE.MODEM.1.UPDATE " + LINE),
        (2, 7, "META.DEVICE.MODEM.1.UPDATE " + LINE.replace("usb0", "wlan0")),
        (3, 7, "META.NODE.SENSOR.cpu {\"Timestamp\": 1}"),
        (4, 7, "META.DEVICE.MODEM.1.UPDATE " + LINE[:30]),
    ], "msg_id long, node_id int, value string")
    out = tel.decode_modem_messages(msgs).collect()
    assert [(r["msg_id"], r["interface_name"], r["ts"]) for r in out] == [(1, "usb0", 990.25)]


def test_a_line_holds_one_object_and_nothing_else(spark):
    df = lines(spark, [("metadata_7_1.txt", i, line) for i, line in enumerate([LINE, f" {LINE}\t", LINE + " xyz", LINE + LINE, LINE + "," + LINE, "[]", "7", "{}"])])
    assert {r["line_no"] for r in tel.read_modem_logs(df).collect()} == {0, 1, 7}
    assert {r["line_no"]: r["reason"] for r in tel.telemetry_rejects(df).collect()} == {**dict.fromkeys(range(2, 7), "json"), 7: "key"}
    plan = tel.modem_samples(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_states_are_those_of_the_samples_with_fewer_columns(spark):
    df = lines(spark, [("metadata_7_1.txt", i, line) for i, line in enumerate([LINE, LINE.replace("990", "991"), LINE, "no json"])])
    columns = [*tel.SAMPLE_KEY, *tel.STATE_COLUMNS, "rssi"]
    states = tel.modem_states(df)
    assert states.columns == columns
    assert sorted(states.collect()) == sorted(tel.modem_samples(df).select(*columns).collect())
    plan = states._jdf.queryExecution().optimizedPlan().toString()
    assert "imsi_mccmnc" in plan and "enodeb_id" not in plan and plan.count("from_json") == 1


def test_the_jvm_compiles_the_decoding_of_samples(spark):
    """It only interprets methods of more than 8,000 bytes; half of that leaves room for what a query adds."""
    lines = spark.createDataFrame([("metadata_7_1.txt", 1, "{}")], "log_file string, line_no int, line string")
    parts = tel.sample_candidates(lines)._jdf.queryExecution().debug().codegenToSeq()
    assert max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) <= 4000
