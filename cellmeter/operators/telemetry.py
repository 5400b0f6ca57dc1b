"""Modem telemetry: JSON samples to a typed, keyed time series.

Each log line is one JSON object published by the node's modem manager.
Lines are decoded as ``map<string,string>`` so unknown keys never fail a
line, then mapped to columns by their exact key names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import strip_ws

SAMPLE_KEY = ["node_id", "interface_name", "ts"]
STATE_COLUMNS = ["ip_address", "imsi_mccmnc", "operator", "device_mode", "device_state"]
OPERATOR_CHARS = 20

# JSON key -> (column, type).  DataId and DataVersion are dropped.
SAMPLE_FIELDS = [
    ("Timestamp", "ts", "double"),
    ("InterfaceName", "interface_name", "string"),
    ("InternalInterface", "internal_interface", "string"),
    ("IPAddress", "ip_address", "string"),
    ("InternalIPAddress", "internal_ip_address", "string"),
    ("IMSIMCCMNC", "imsi_mccmnc", "int"),
    ("NWMCCMNC", "nw_mccmnc", "int"),
    ("Operator", "operator", "string"),
    ("DeviceMode", "device_mode", "int"),
    ("DeviceSubmode", "device_submode", "int"),
    ("DeviceState", "device_state", "int"),
    ("RSSI", "rssi", "int"),
    ("SequenceNumber", "sequence_number", "int"),
    ("CID", "cid", "int"),
    ("PCI", "pci", "int"),
    ("Band", "band", "int"),
    ("Frequency", "frequency", "int"),
    ("IMEI", "imei", "string"),
    ("IMSI", "imsi", "string"),
    ("ICCID", "iccid", "string"),
    ("LAC", "lac", "string"),
    ("RSRP", "rsrp", "int"),
    ("RSRQ", "rsrq", "int"),
    ("RSCP", "rscp", "int"),
    ("ECIO", "ecio", "int"),
    ("ENODEBID", "enodeb_id", "string"),
]
SAMPLE_COLUMNS = ["node_id"] + [c for _, c, _ in SAMPLE_FIELDS]


def with_json_object(df: DataFrame, text: Column, name: str = "m") -> DataFrame:
    """`df` with `text` as a string map when it is one JSON object and nothing else, else NULL.

    Read as the only element of a list, text after the object is an error and
    a second object is seen. The generator makes Spark decode each text once,
    however often the map is used.
    """
    # Trimming goes over the whole text, and few lines need it.
    bare = F.when(text.startswith("{") & text.endswith("}"), text).otherwise(strip_ws(text))
    listed = F.from_json(F.concat(F.lit("["), bare, F.lit("]")), "array<map<string,string>>")
    df = df.withColumn("_listed", F.explode(F.array(listed)))
    return df.withColumn(name, F.when(F.size("_listed") == 1, F.get("_listed", 0))).drop("_listed")


def node_of_log(log_file: Column) -> Column:
    """Node id: the integer between ``metadata_`` and the next ``_`` of the log name."""
    return F.regexp_extract(log_file, r"metadata_(\d+)_", 1).try_cast("int")


def read_modem_logs(lines: DataFrame) -> DataFrame:
    """Log lines that are JSON objects, with the node id from the file name."""
    extra = ["uploaded_at"] if "uploaded_at" in lines.columns else []
    return with_json_object(lines, F.col("line")).where("m is not null").select(
        node_of_log(F.col("log_file")).alias("node_id"), "log_file", "line_no", "line", *extra
    )


def _int_value(v: Column) -> Column:
    return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("int"))


def _value(m: Column, key: str, typ: str) -> Column:
    v = m[key]
    if typ == "int":
        return _int_value(v)
    if typ == "double":
        return v.try_cast("double")
    return v


def decode_sample(m: Column, fields: list[tuple[str, str, str]] = SAMPLE_FIELDS) -> list[Column]:
    """Typed sample columns from a decoded JSON map, or from a struct of the same texts."""
    cols = []
    for key, col, typ in fields:
        v = _value(m, key, typ)
        if col == "operator":
            v = F.substring(v, 1, OPERATOR_CHARS)
        cols.append(v.alias(col))
    return cols


def with_values(df: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """`df` with the texts of `fields` from its map ``m`` as struct ``v``, and the numbers among them as list ``v.ints``.

    The generator makes Spark search the map once for each field. Typing a
    field straight from the map searches it for every use of the text. The whole
    numbers are typed by one expression for all: one for each makes the
    generated method so long that the JVM never compiles it.
    """
    texts = [F.col("m")[key].alias(key) for key, _, typ in fields if typ != "int"]
    ints = F.transform(F.array(*[F.col("m")[key] for key, _, typ in fields if typ == "int"]), _int_value)
    return df.withColumn("v", F.explode(F.array(F.struct(*texts, ints.alias("ints")))))


def typed_values(fields: list[tuple[str, str, str]]) -> list[Column]:
    """Typed sample columns from the struct ``v`` of `with_values`."""
    place = {key: i for i, key in enumerate(key for key, _, typ in fields if typ == "int")}
    others = iter(decode_sample(F.col("v"), [f for f in fields if f[2] != "int"]))
    return [F.get("v.ints", place[key]).alias(col) if key in place else next(others) for key, col, _ in fields]


def reject_reason(m: Column) -> Column:
    """Why a line cannot become a sample: json, case or key; NULL when usable."""
    keys = F.map_keys(m)
    dup_case = F.size(keys) != F.size(F.array_distinct(F.transform(keys, F.lower)))
    missing = m["Timestamp"].try_cast("double").isNull() | m["InterfaceName"].isNull()
    return F.when(m.isNull(), "json").when(dup_case, "case").when(missing, "key")


def sample_candidates(lines: DataFrame, columns: list[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Every usable line as a typed sample with its key and `columns`, before de-duplication.

    Keeps ``log_file``, ``line_no`` and ``uploaded_at`` for lineage.
    """
    fields = [f for f in SAMPLE_FIELDS if f[1] in (*SAMPLE_KEY, *columns)]
    extra = [F.col("uploaded_at")] if "uploaded_at" in lines.columns else [F.lit(None).cast("timestamp").alias("uploaded_at")]
    parsed = with_json_object(lines.select("log_file", "line_no", "line", *extra), F.col("line"))
    usable = with_values(parsed.where(reject_reason(F.col("m")).isNull()), fields)
    return usable.select(
        "log_file", "line_no", "uploaded_at", node_of_log(F.col("log_file")).alias("node_id"), *typed_values(fields)
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line (log_file, line_no) with its node, the reason why it is no sample, and its values; each is decoded once."""
    parsed = with_json_object(lines.select("log_file", "line_no", "line"), F.col("line")).withColumn("reason", reject_reason(F.col("m")))
    judged = with_values(parsed, SAMPLE_FIELDS)
    return judged.select("log_file", "line_no", node_of_log(F.col("log_file")).alias("node_id"), "reason", *typed_values(SAMPLE_FIELDS))


def telemetry_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become samples, with reason json, case or key."""
    parsed = with_json_object(lines, F.col("line"))
    return parsed.select("log_file", "line_no", reject_reason(F.col("m")).alias("reason")).where(F.col("reason").isNotNull())


def first_per_key(df: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the row with the least `order` tuple.

    A partial aggregate per task keeps only the current winner, so a key
    with many copies is reduced before the shuffle.
    """
    payload = [c for c in cols if c not in key]
    agg = F.min_by(F.struct(*payload), F.struct(*order)).alias("w")
    return df.groupBy(*key).agg(agg).select(*key, *[F.col("w." + c).alias(c) for c in payload])


def modem_samples(lines: DataFrame) -> DataFrame:
    """One sample per (node_id, interface_name, ts); the first line in (log_file, line_no) wins."""
    cand = sample_candidates(lines)
    keep = SAMPLE_COLUMNS + ["log_file", "line_no", "uploaded_at"]
    return first_per_key(cand, SAMPLE_KEY, ["log_file", "line_no"], keep)


def modem_states(lines: DataFrame) -> DataFrame:
    """The samples of `modem_samples` with only their state and signal: a fraction of the columns to decode and shuffle."""
    columns = [*STATE_COLUMNS, "rssi"]
    return first_per_key(sample_candidates(lines, columns), SAMPLE_KEY, ["log_file", "line_no"], columns)


def dedupe_modem_samples(lines: DataFrame) -> DataFrame:
    """Keys seen more than once, how many copies, whether they disagree, and the winner.

    Disagreement is detected as min(row) != max(row) over the typed columns,
    one pass with no collection of the copies.
    """
    cand = sample_candidates(lines)
    typed = F.struct(*[c for c in SAMPLE_COLUMNS if c not in SAMPLE_KEY])
    return (
        cand.groupBy(*SAMPLE_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.min(typed).alias("lo"),
            F.max(typed).alias("hi"),
            F.min(F.struct("log_file", "line_no")).alias("k"),
        )
        .where(F.col("copies") > 1)
        .select(
            *SAMPLE_KEY,
            "copies",
            (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"),
            F.col("k.log_file").alias("kept_file"),
            F.col("k.line_no").alias("kept_line"),
        )
    )


MODEM_TOPIC = "META.DEVICE.MODEM"


def _with_message(messages: DataFrame) -> DataFrame:
    """Messages of the modem topic with their JSON as map `m`; it starts at the first brace."""
    v = F.col("value")
    body = F.substring(v, F.locate("{", v), F.length(v))
    return with_json_object(messages.where(v.startswith(MODEM_TOPIC)), F.when(F.locate("{", v) > 0, body))


def bus_candidates(messages: DataFrame) -> DataFrame:
    """Every bus message (msg_id, node_id, received_at, value) that makes a whole sample of a ``usb`` interface."""
    usable = _with_message(messages).where(reject_reason(F.col("m")).isNull())
    return usable.select("msg_id", "received_at", "node_id", *decode_sample(F.col("m"))).where(F.col("interface_name").contains("usb"))


def decode_modem_messages(messages: DataFrame) -> DataFrame:
    """Bus messages of the modem topic decoded to samples of ``usb`` interfaces.

    The JSON starts at the first ``{``; other topics, broken JSON and other
    interfaces give no row.  Works on batch and streaming frames alike.
    """
    decoded = _with_message(messages)
    out = decoded.select(
        "msg_id", "node_id", *[c for c in ["received_at"] if c in messages.columns], *decode_sample(F.col("m"))
    )
    return out.where(F.col("interface_name").contains("usb"))
