"""Load bookkeeping on the smallest campaign tables: every file is accounted for, loads are idempotent."""

import os

import pytest
from pyspark.sql import functions as F

from cellmeter.operators import quality
from cellmeter.plans import load
from cellmeter.plans.campaign import Campaign
from cellmeter.session import scratch_path


@pytest.fixture(scope="module")
def campaign(spark, sf0001):
    return Campaign(spark, sf0001)


def test_every_file_loaded_or_rejected(campaign):
    names = {r["name"] for r in campaign.files.select("name").collect()}
    parsed = set()
    for df in (campaign.lookups, campaign.traceroutes, campaign.pings, campaign.fetches):
        parsed |= {r["name"] for r in df.select("name").collect()}
    rejected = {r["name"] for r in quality.rejects(campaign.files).collect()}
    assert parsed.isdisjoint(rejected) and parsed | rejected == names


def test_status_partition(campaign):
    st = campaign.status.cache()
    assert st.count() == st.select("name").distinct().count()
    loaded_files = {r["filename"] for r in campaign.loaded_files.collect()}
    skipped = {r["name"] for r in st.where("status = 'skipped'").collect()}
    assert skipped == loaded_files & {r["name"] for r in st.collect()}
    assert st.where("status = 'loaded' and reason is not null").count() == 0


def test_incremental_load_twice_adds_nothing(spark, campaign):
    out = scratch_path(spark, "test_incremental")
    loaded_path = os.path.join(out, "loaded_files")
    campaign.loaded_files.write.parquet(loaded_path)
    first = load.load_archives(campaign, out, loaded_path).where("status = 'loaded'").count()
    assert first > 0
    again = Campaign(spark, campaign.root, loaded_files=spark.read.parquet(loaded_path))
    assert again.status.where("status = 'loaded'").count() == 0
    rows = spark.read.parquet(os.path.join(out, "pings")).count()
    load.load_archives(again, out, loaded_path)
    assert spark.read.parquet(os.path.join(out, "pings")).count() == rows


def test_telemetry_load_is_idempotent(spark, campaign):
    out = scratch_path(spark, "test_telemetry_load")
    n1 = load.load_telemetry(campaign.log_lines, out).count()
    n2 = load.load_telemetry(campaign.log_lines, out).count()
    assert n1 == n2 == campaign.samples.count()


def test_dedupe_report_keeps_first_copy(spark):
    import datetime as dt

    content = "198.51.100.7 : xmt/rcv/%loss = 1/1/0%, min/avg/max = 1.0/1.0/1.0\n"
    name = "results/fping_h.example_usb0_198.51.100.7_900_7.txt"
    arts = spark.createDataFrame([
        ("7/a.tar.gz", name, content, dt.datetime(2017, 3, 2)),
        ("7/a.tar.gz", name, content, dt.datetime(2017, 3, 2)),
        ("7/b.tar.gz", name, content, dt.datetime(2017, 3, 1)),
    ], "source string, filename string, content string, uploaded_at timestamp")
    c = Campaign(spark, "unused", artifacts=arts, loaded_files=spark.createDataFrame([], "filename string, loaded_at timestamp"))
    from cellmeter.operators import catalog as cat

    parsed = {"fping": c.pings.select("name", *cat.EXPERIMENT_KEY, "dst_ip", "protocol")}
    rows = quality.dedupe_measurements(arts, parsed).collect()
    assert [(r.source, r.kept_source) for r in rows] == [("7/a.tar.gz", "7/b.tar.gz")]


def test_orphans(spark):
    packets = spark.createDataFrame([("tcp_a",), ("tcp_b",), (None,)], "stem string")
    fetches = spark.createDataFrame([("tcp_a.curl",)], "name string")
    exps = spark.createDataFrame([(1,), (2,), (None,)], "node_id int")
    nodes = spark.createDataFrame([(1,)], "node_id int")
    got = sorted(tuple(r) for r in quality.orphans(packets, fetches, exps, nodes).collect())
    assert got == [("node", "2"), ("packets", "tcp_b")]


def ping_file(n, start=900, node=7):
    """A made-up ping result of one node, named for its address."""
    ip = f"198.51.100.{n}"
    return f"{node}/a{n}.tar.gz", f"results/fping_h.example_usb0_{ip}_{start}_{node}.txt", f"{ip} : xmt/rcv/%loss = 1/1/0%, min/avg/max = 1.0/1.0/1.0\n"


def deliveries(spark, rows, tmp):
    """A campaign over `rows` alone; its other tables are empty."""
    import datetime as dt

    spark.createDataFrame([], "filename string, line_no int, line string").write.mode("overwrite").parquet(f"{tmp}/packet_exports")
    arts = spark.createDataFrame([(*r, dt.datetime(2017, 3, 1)) for r in rows], "source string, filename string, content string, uploaded_at timestamp")
    return arts


def test_loads_of_one_day_keep_each_others_rows(spark, tmp_path):
    out, loaded = str(tmp_path / "out"), str(tmp_path / "loaded")
    spark.createDataFrame([], "filename string, loaded_at timestamp").write.parquet(loaded)

    def deliver(rows, load_id):
        c = Campaign(spark, str(tmp_path), artifacts=deliveries(spark, rows, tmp_path), loaded_files=spark.read.parquet(loaded))
        return {r["name"]: r["status"] for r in load.load_archives(c, out, loaded, load_id).collect()}

    broken = ("7/b.tar.gz", "results/fping_h.example_usb0_198.51.100.9_900_7.txt", "")
    assert set(deliver([ping_file(1), broken], "load-a").values()) == {"loaded", "rejected"}
    second = deliver([ping_file(1), ping_file(2), ("7/c.tar.gz", "results/other_x.txt", "?")], "load-b")
    assert sorted(second.values()) == ["loaded", "rejected", "skipped"]
    assert {r["dst_ip"] for r in spark.read.parquet(f"{out}/pings").collect()} == {"198.51.100.1", "198.51.100.2"}
    assert spark.read.parquet(f"{out}/rejects").count() == 2
    assert [(r["files"], r["kinds"]) for r in load.stored_experiments(spark, out).collect()] == [(3, ["fping"])]
    # The same load again, as after a failure before its names were recorded.
    c = Campaign(spark, str(tmp_path), artifacts=deliveries(spark, [ping_file(1), broken], tmp_path), loaded_files=spark.read.parquet(loaded).limit(0))
    load.load_archives(c, out, None, "load-a")
    assert spark.read.parquet(f"{out}/pings").count() == 2 and spark.read.parquet(f"{out}/rejects").count() == 2


def test_telemetry_loads_add_up(spark, tmp_path):
    rows = [(f"metadata_{n}_1.txt", 1, f'{{"Timestamp": {ts}, "InterfaceName": "usb0"}}') for n, ts in ((7, 5), (8, 6), ("x", 7))] + [("metadata_7_1.txt", 2, "{")]
    lines = spark.createDataFrame(rows, "log_file string, line_no int, line string")
    more = spark.createDataFrame([("metadata_7_2.txt", 1, "nothing"), ("metadata_7_2.txt", 2, '{"Timestamp": 8, "InterfaceName": "usb0"}')], lines.schema)
    out = str(tmp_path)
    for part, samples, aside in ((lines, 3, 1), (more, 4, 2), (lines, 4, 2)):
        assert load.load_telemetry(part, out).count() == samples
        assert spark.read.parquet(f"{out}/telemetry_quarantine").count() == aside


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    from cellmeter.sources.tables import read_stored

    assert read_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        read_stored(spark, str(tmp_path / "damaged")).count()


def test_damaged_archives_give_no_members(spark, tmp_path):
    import io
    import random
    import tarfile

    from cellmeter.sources.artifacts import read_archives

    rng = random.Random(1)
    data = io.BytesIO()
    with tarfile.open(fileobj=data, mode="w:gz") as tar:
        for i in range(40):
            text = "".join(rng.choices("abcdef \n", k=500)).encode()
            info = tarfile.TarInfo(f"results/f{i}.txt")
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text))
    good = data.getvalue()
    damaged = bytearray(good)
    for at in range(4000, 4020):
        damaged[at] ^= 255
    for name, content in (("good", good), ("cut", good[: len(good) // 2]), ("damaged", bytes(damaged)), ("text", b"no archive")):
        (tmp_path / f"{name}.tar.gz").write_bytes(content)
    members, corrupt = read_archives(spark, str(tmp_path))
    assert [(r["path"], r["count"]) for r in members.groupBy("path").count().collect()] == [("good.tar.gz", 40)]
    assert {r["path"] for r in corrupt.collect()} == {"cut.tar.gz", "damaged.tar.gz", "text.tar.gz"}


def test_synced_tables_cover_every_parsed_file(spark, sf0001):
    from cellmeter.plans import labels

    wanted = {r["name"] for job in (labels.synced_pings, labels.synced_fetches) for r in job(spark, sf0001).collect()}
    got = [r["name"] for r in labels.build_synced_tables(spark, sf0001).collect()]
    assert len(got) == len(wanted) > 0 and set(got) == wanted


def test_a_session_without_a_shared_folder_makes_its_own(spark, monkeypatch):
    from cellmeter import session

    given = []

    class Context:
        master, _jsc = "local[2]", None

        def setCheckpointDir(self, path):
            given.append(path)

    class NoFolder:
        def isDefined(self):
            return False

    class Session:
        sparkContext = Context()
        conf = type("Conf", (), {"get": staticmethod(lambda *_: None)})

    Context._jsc = type("Jsc", (), {"sc": lambda self: type("Sc", (), {"getCheckpointDir": lambda self: NoFolder()})()})()
    assert session.shared_dir(Session()) == given[0]
    Context.master = "spark://host"
    with pytest.raises(RuntimeError):
        session.shared_dir(Session())
