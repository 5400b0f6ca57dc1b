"""Result-file catalog: names, kinds, measurement keys and experiments.

A result file's name encodes its measurement keys::

    dig_{start}_{end}_{target}_{interface}_{container_ts}_{resolver}_{node}_{0|1}.txt
    traceroute_{start}_{end}_{target}_{interface}_{dst_ip}_{container_ts}_{node}.txt
    fping_{target}_{interface}_{dst_ip}_{container_ts}_{node}.txt
    {tcp|tls}_{target}_{interface}_{dst_ip}_{container_ts}_{node}.curl

Host names cannot contain ``_`` for the split to work; the one known
offender, ``invenio_tracking_``, is rewritten to ``invenio.tracking.`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import digits_only
from cellmeter.sources.artifacts import MEASUREMENT_SUFFIX, file_name

KINDS = ("dig", "traceroute", "fping", "tcp", "tls")
FIELD_COUNT = {"dig": 9, "traceroute": 8, "fping": 6, "tcp": 6, "tls": 6}
EXPERIMENT_KEY = ["target", "interface", "container_ts", "node_id"]

# Field positions per kind (0-based, after the rewrite and split on "_").
_POS = {
    "dig": dict(start_ts=1, end_ts=2, target=3, interface=4, container_ts=5, resolver_name=6, node_id=7, subnet_flag=8),
    "traceroute": dict(start_ts=1, end_ts=2, target=3, interface=4, dst_ip=5, container_ts=6, node_id=7),
    "fping": dict(target=1, interface=2, dst_ip=3, container_ts=4, node_id=5),
    "tcp": dict(target=1, interface=2, dst_ip=3, container_ts=4, node_id=5),
    "tls": dict(target=1, interface=2, dst_ip=3, container_ts=4, node_id=5),
}
_NUMERIC = ("start_ts", "end_ts", "container_ts", "node_id")
_TYPES = {"start_ts": "bigint", "end_ts": "bigint", "container_ts": "bigint", "node_id": "int"}


def name_stem(name: Column) -> Column:
    """The name without its ``.txt``/``.curl``/``.csv`` suffix."""
    return F.regexp_replace(name, r"\.(txt|curl|csv)$", "")


def name_fields(name: Column) -> Column:
    """The name's key fields, after the ``invenio_tracking_`` rewrite."""
    return F.split(F.replace(name_stem(name), F.lit("invenio_tracking_"), F.lit("invenio.tracking.")), "_")


def kind_of(name: Column) -> Column:
    """The measurement tool: the name's prefix if it is a known one, else NULL."""
    first = F.substring_index(name, "_", 1)
    return F.when(first.isin(*KINDS), first)


def _field(parts: Column, kind: Column, col: str) -> Column:
    expr = None
    for k, pos in _POS.items():
        if col in pos:
            v = F.get(parts, pos[col])
            expr = F.when(kind == k, v) if expr is None else expr.when(kind == k, v)
    return expr if expr is not None else F.lit(None)


def with_keys(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add kind, ok and the measurement-key columns parsed from the file name.

    ok is false, and every key column NULL, when the kind is unknown, the
    field count is wrong for the kind, or a number field is not digits.
    The generator makes Spark split each name once, also below a filter on these
    columns, and split only names of the kind that such a filter asks for.
    """
    base = df.columns
    fields = ("target", "interface", "container_ts", "node_id", "start_ts", "end_ts", "dst_ip",
              "resolver_name", "subnet_flag")
    df = df.withColumn("kind", kind_of(F.col(name_col))).withColumn("_parts", F.explode(F.array(name_fields(F.col(name_col)))))
    parts, kind = F.col("_parts"), F.col("kind")
    df = df.select(*base, "kind", "_parts", *[_field(parts, kind, c).alias("_raw_" + c) for c in fields])
    expected = F.create_map(*[x for k, n in FIELD_COUNT.items() for x in (F.lit(k), F.lit(n))])[kind]
    numeric_ok = F.lit(True)
    for c in _NUMERIC:
        v = F.col("_raw_" + c)
        numeric_ok = numeric_ok & (v.isNull() | (digits_only(v) & v.try_cast(_TYPES[c]).isNotNull()))
    ok = F.coalesce(kind.isNotNull() & (F.size(parts) == expected) & numeric_ok, F.lit(False))
    df = df.withColumn("ok", ok)
    raw = {c: F.col("_raw_" + c) for c in fields}
    key = {
        "target": raw["target"],
        "interface": raw["interface"],
        "container_ts": raw["container_ts"].try_cast("bigint"),
        "node_id": raw["node_id"].try_cast("int"),
        "start_ts": raw["start_ts"].try_cast("bigint"),
        "end_ts": raw["end_ts"].try_cast("bigint"),
        "dst_ip": raw["dst_ip"],
        "resolver_name": raw["resolver_name"],
        "subnet_requested": F.when(kind == "dig", raw["subnet_flag"] == "1"),
    }
    return df.select(*base, "kind", "ok", *[F.when(F.col("ok"), v).alias(c) for c, v in key.items()])


def result_files(artifacts: DataFrame) -> DataFrame:
    """One row per distinct file name with the content of its first usable copy.

    Copies are ordered by (empty content last, uploaded_at, source); the
    aggregation combines map-side, so many copies of one name stay cheap.
    Adds ``copies``, ``all_empty``, and ``first_uploaded_at`` and
    ``first_source`` of the copy that arrived first, whatever it holds.
    """
    a = artifacts.select(file_name().alias("name"), "source", "content", "uploaded_at")
    w = F.min_by(
        F.struct("source", "content", "uploaded_at"),
        F.struct((F.length("content") == 0).alias("empty"), "uploaded_at", "source"),
    )
    return a.groupBy("name").agg(
        w.alias("w"),
        F.min(F.struct("uploaded_at", "source")).alias("f"),
        F.count(F.lit(1)).alias("copies"),
        F.min(F.length("content") == 0).alias("all_empty"),
    ).select("name", "w.source", "w.content", "w.uploaded_at", F.col("f.uploaded_at").alias("first_uploaded_at"),
             F.col("f.source").alias("first_source"), "copies", "all_empty")


def catalog_artifacts(artifacts: DataFrame) -> DataFrame:
    """Classify each distinct measurement file and split its name into keys."""
    files = result_files(artifacts.where(F.col("filename").rlike(r"\.(txt|curl)$")))
    return with_keys(files)


def file_names(artifacts: DataFrame) -> DataFrame:
    """Each distinct measurement file's name with its keys and first arrival; no text is read."""
    a = artifacts.where(F.col("filename").rlike(MEASUREMENT_SUFFIX)).groupBy(file_name().alias("name"))
    return with_keys(a.agg(F.min("uploaded_at").alias("first_uploaded_at")))


def file_copies(artifacts: DataFrame) -> DataFrame:
    """Every copy of a measurement file with the keys from its name, and its `order` among the copies: empty ones last."""
    order = F.struct((F.length("content") == 0).alias("empty"), "uploaded_at", "source").alias("order")
    return with_keys(artifacts.where(F.col("filename").rlike(MEASUREMENT_SUFFIX)).select(file_name().alias("name"), "source", "uploaded_at", "content", order))


def usable(files: DataFrame, accepted: Column, keep_rejected: bool) -> DataFrame:
    """The `accepted` files, or all with the verdict as column `accepted`."""
    return files.withColumn("accepted", F.coalesce(accepted, F.lit(False))) if keep_rejected else files.where(accepted)


def first_copies(parsed: DataFrame) -> DataFrame:
    """The first copy of each name among `parsed` copies, if it was accepted.

    `parsed` comes from `file_copies` through a parser. So text is parsed where
    it is read, and only the typed rows are shuffled.
    """
    own = [c for c in parsed.columns if c not in ("name", "order", "accepted")]
    first = F.min_by(F.when(F.col("accepted"), F.struct(*own)), F.col("order")).alias("w")
    met = parsed.groupBy("name").agg(first, F.min(F.struct("uploaded_at", "source")).alias("f")).where("w is not null")
    return met.select("name", "w.*", F.col("f.uploaded_at").alias("first_uploaded_at"), F.col("f.source").alias("first_source"))


def experiments(catalog: DataFrame) -> DataFrame:
    """One row per experiment key with its file count and sorted distinct kinds.

    Content plays no part: an experiment whose files are all broken exists.
    """
    return (
        catalog.where("ok")
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.count_distinct("name").cast("int").alias("files"),
            F.array_sort(F.collect_set("kind")).alias("kinds"),
        )
    )


def experiment_id(prefix: str = "") -> Column:
    """Stable experiment id: a hash of the experiment key, equal for equal keys."""
    cols = [F.col(prefix + c) for c in EXPERIMENT_KEY]
    return F.sha2(F.to_json(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])), 256)


def measurement_id(name: Column) -> Column:
    """Stable measurement id: a hash of the file name without its suffix."""
    return F.sha2(name_stem(name), 256)


def measurement_ids(catalog: DataFrame) -> DataFrame:
    """Experiment and measurement ids for every parsable file."""
    return catalog.where("ok").select(
        "name", experiment_id().alias("experiment_id"), measurement_id(F.col("name")).alias("measurement_id")
    )
