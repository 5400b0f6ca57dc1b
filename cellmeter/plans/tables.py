"""The stored measurement tables: fixed schemas, builders and the day-partitioned writer.

Every table has a fixed schema and is partitioned by ``day``, the UTC date
of the experiment's container timestamp (of the sample time for
``modem_samples``).  Detail tables carry the day of their parent so a day's
partition holds whole measurements.  Writes overwrite only the days they
contain, so writing the same load twice leaves one copy.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.operators import catalog as cat
from cellmeter.operators import context as ctx
from cellmeter.operators import dns, ping, traceroute
from cellmeter.operators.fetch import DOUBLE_METRICS, PACKET_FIELDS
from cellmeter.operators.fleet import day_of
from cellmeter.operators.quality import conform

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "array<int>": T.ArrayType(T.IntegerType()),
    "array<string>": T.ArrayType(T.StringType()),
}


def schema(spec: str) -> T.StructType:
    """A StructType from ``name type, name type, ...``."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


EXPERIMENT = "target string, interface string, container_ts bigint, node_id int"
CONTEXT = (
    "operator string, network_technology string, public_ip string, device_state int, modem_ip string, "
    "mccmnc int, gap_before_s int, sample_before_ts double, gap_after_s int, sample_after_ts double, "
    "context_ok boolean"
)
FETCH_METRICS = (
    "local_ip string, ssl_verify_result int, http_code int, local_port int, num_redirects int, size_download int, "
    "http_connect int, " + ", ".join(f"{m} double" for m in DOUBLE_METRICS)
)
PACKETS = ", ".join(f"{n} {t}" for n, t in PACKET_FIELDS)

# Table name -> (schema, unique key, address columns).
TABLES = {
    "experiments": (
        schema(f"experiment_id string, {EXPERIMENT}, files int, kinds array<string>, public_ip string, "
               "modem_ip string, operator string, network_technology string, mccmnc int"),
        ["target", "interface", "container_ts", "node_id"], (),
    ),
    "dns_lookups": (
        schema(f"experiment_id string, dns_id string, {EXPERIMENT}, {CONTEXT}, start_ts bigint, end_ts bigint, "
               "filename string, resolver_name string, resolver_ip string, client_subnet string, dig_version string, "
               "protocol string, when_text string, server string, dnssec string, edns int, accepted_size int, "
               "query_time_ms int, msg_size int, subnet_requested boolean, subnet_echoed boolean, when_ts timestamp"),
        ["experiment_id", "resolver_name"], ("resolver_ip", "client_subnet"),
    ),
    "dns_records": (
        schema("experiment_id string, dns_id string, pos int, section string, name string, ttl int, "
               "record_type string, value string"),
        ["dns_id", "pos"], (),
    ),
    "traceroutes": (
        schema(f"experiment_id string, traceroute_id string, {EXPERIMENT}, {CONTEXT}, start_ts bigint, "
               "end_ts bigint, filename string, dst_ip string, protocol string, max_hops int, probe_size int"),
        ["experiment_id", "dst_ip", "protocol"], ("dst_ip",),
    ),
    "traceroute_hops": (
        schema("experiment_id string, traceroute_id string, hop int, ip string, rtt_us array<int>, "
               "annotations array<string>"),
        ["traceroute_id", "hop", "ip"], ("ip",),
    ),
    "pings": (
        schema(f"experiment_id string, ping_id string, {EXPERIMENT}, {CONTEXT}, filename string, dst_ip string, "
               "protocol string, successful boolean, min_rtt_ms double, avg_rtt_ms double, max_rtt_ms double, "
               "loss_pct double, sent int, received int"),
        ["experiment_id", "dst_ip", "protocol"], ("dst_ip",),
    ),
    "ping_probes": (
        schema("experiment_id string, ping_id string, ip string, probe_no int, probe_size int, rtt_ms double, "
               "running_avg_rtt_ms double, running_loss_pct double"),
        ["ping_id", "probe_no", "ip"], ("ip",),
    ),
    "fetches": (
        schema(f"experiment_id string, fetch_id string, {EXPERIMENT}, {CONTEXT}, filename string, dst_ip string, "
               f"protocol string, {FETCH_METRICS}"),
        ["experiment_id", "dst_ip", "protocol"], ("dst_ip", "local_ip"),
    ),
    "fetch_packets": (
        schema(f"experiment_id string, fetch_id string, {PACKETS}"),
        ["fetch_id", "frame_number"], ("ip_src", "ip_dst"),
    ),
    "modem_samples": (
        schema("node_id int, interface_name string, ts double, internal_interface string, ip_address string, "
               "internal_ip_address string, imsi_mccmnc int, nw_mccmnc int, operator string, device_mode int, "
               "device_submode int, device_state int, rssi int, sequence_number int, cid int, pci int, band int, "
               "frequency int, imei string, imsi string, iccid string, lac string, rsrp int, rsrq int, rscp int, "
               "ecio int, enodeb_id string"),
        ["node_id", "interface_name", "ts"], ("ip_address", "internal_ip_address"),
    ),
}
#: Column that says which load stored a row, and its value where a table has a single load.
LOAD, FIRST_LOAD = "load_id", "load-first"
TASKS_PER_DAY = 8
#: Tables written at a time.
WRITERS = 4
HEADER_ID = {"dns_lookups": "dns_id", "traceroutes": "traceroute_id", "pings": "ping_id", "fetches": "fetch_id"}


def _ids(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn("experiment_id", cat.experiment_id()).withColumn(
        id_col, cat.measurement_id(F.col("name"))
    ).withColumn("filename", F.col("name"))


def _day_of_container(df: DataFrame) -> Column:
    return day_of(F.col("container_ts"))


def headers(campaign) -> dict[str, DataFrame]:
    """Header tables with ids, before context labelling (context columns NULL)."""
    return {
        "dns_lookups": _ids(campaign.lookups, "dns_id").withColumn("when_ts", F.lit(None).cast("timestamp")),
        "traceroutes": _ids(campaign.traceroutes, "traceroute_id"),
        "pings": _ids(campaign.pings, "ping_id"),
        "fetches": _ids(campaign.fetches, "fetch_id"),
    }


def build_tables(campaign, labelled: dict[str, DataFrame] | None = None, with_packets: bool = True) -> dict[str, DataFrame]:
    """All measurement tables of `campaign`, each with a ``day`` column.

    `labelled` may replace header tables by versions carrying the context
    block.  Detail rows are derived from the same parsed files as their
    header, so they carry its ids and day without a join, and need no label.
    """
    h = headers(campaign)
    out = {name: df.withColumn("day", _day_of_container(df)) for name, df in {**h, **(labelled or {})}.items()}
    exps = cat.experiments(campaign.files)
    out["experiments"] = exps.withColumn("experiment_id", cat.experiment_id()).withColumn("day", _day_of_container(exps))

    lk = h["dns_lookups"].withColumn("day", _day_of_container(h["dns_lookups"]))
    out["dns_records"] = lk.select("experiment_id", "dns_id", "day", F.posexplode("records").alias("p0", "r")).select(
        "experiment_id", "dns_id", "day", (F.col("p0") + 1).cast("int").alias("pos"), "r.*"
    )
    tr = h["traceroutes"].withColumn("day", _day_of_container(h["traceroutes"]))
    out["traceroute_hops"] = tr.select(
        "experiment_id", "traceroute_id", "day", F.explode(traceroute.hop_array(F.col("content"))).alias("h")
    ).select("experiment_id", "traceroute_id", "day", "h.*")
    pg = h["pings"].withColumn("day", _day_of_container(h["pings"]))
    out["ping_probes"] = pg.where("successful").select(
        "experiment_id", "ping_id", "day", F.explode(ping.probe_array(F.col("content"))).alias("p")
    ).select("experiment_id", "ping_id", "day", "p.*")
    if not with_packets:
        return out
    fe = h["fetches"].withColumn("day", _day_of_container(h["fetches"])).select(
        "experiment_id", "fetch_id", "day", cat.name_stem(F.col("name")).alias("stem")
    )
    out["fetch_packets"] = campaign.packets.join(fe, "stem").drop("stem", "line_no")
    return out


def conformed(name: str, df: DataFrame) -> DataFrame:
    """`df` cast to table `name`'s schema plus ``day``, with an ``issues`` list."""
    sch, keys, addresses = TABLES[name]
    full = T.StructType(sch.fields + [T.StructField("day", T.DateType())])
    return conform(df, full, keys, addresses)


def write_load(df: DataFrame, path: str, load_id: str, by: tuple[str, ...] = ()) -> None:
    """Write `df` as the part of the table that belongs to `load_id`.

    Repeating a load replaces its own rows; those of other loads stay.
    """
    out = df.withColumn(LOAD, F.lit(load_id))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD, *by).parquet(path)


def spread_by_day(df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
    """`df` ready to be written by day, in few files.

    A day's rows go to a few tasks by a hash of their leading columns, so a
    busy day is shared out; small days are put together again when the
    shuffle's sizes are known.
    """
    share = F.pmod(F.xxhash64(*[c for c in df.columns if c != "day"][:3]), F.lit(TASKS_PER_DAY))
    return df.repartition("day", share).sortWithinPartitions("day", *(sort_by or []))


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, load_id: str = FIRST_LOAD) -> None:
    """Write `df` partitioned by load and day, replacing only the days of this load that it holds."""
    write_load(spread_by_day(df, sort_by), path, load_id, ("day",))


def write_tables(tables: dict[str, DataFrame], root: str, load_id: str = FIRST_LOAD) -> dict[str, str]:
    """Conform and write every table under `root`; returns the table paths.

    The first is written alone, since it fills the cache that the tables may share. Then a few are
    written at a time, so that one is planned while others keep the cores busy.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        sort = [HEADER_ID[name]] if name in HEADER_ID else None
        write_table(conformed(name, tables[name]).drop("issues"), paths[name], sort, load_id)

    first, *others = tables
    write(first)
    with ThreadPoolExecutor(WRITERS) as pool:
        # Each write gets its own copy of this thread's job group and other settings.
        for written in [pool.submit(inheritable_thread_target(tables[name].sparkSession)(write), name) for name in others]:
            written.result()
    return paths
