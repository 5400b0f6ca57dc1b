"""Load bookkeeping: which files load, which are rejected or skipped, and table hygiene.

A bad file never stops a load: every distinct result file ends up either in
a measurement table or in the rejects report with a reason.  Files already
recorded as loaded are skipped, so a repeated delivery adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.operators import catalog as cat
from cellmeter.operators.dns import is_lookup
from cellmeter.operators.fetch import trailer
from cellmeter.operators.traceroute import is_trace
from cellmeter.sources.artifacts import file_name


def accepted(kind: Column, content: Column) -> Column:
    """True when the file's content is usable output of its tool."""
    return (
        F.when(kind == "dig", is_lookup(content))
        .when(kind == "traceroute", is_trace(content))
        .when(kind == "fping", F.length(content) > 0)
        .when(kind.isin("tcp", "tls"), trailer(content).isNotNull())
        .otherwise(F.lit(False))
    )


def reject_reason(files: DataFrame) -> Column:
    """Why a catalogued file yields no measurement row: name, empty or content; NULL if it loads."""
    return (
        F.when(~F.col("ok"), "name")
        .when(F.col("all_empty"), "empty")
        .when(~accepted(F.col("kind"), F.col("content")), "content")
    )


def rejects(files: DataFrame) -> DataFrame:
    """Every catalogued file that cannot be loaded, with its reason."""
    return files.select("name", reject_reason(files).alias("reason")).where(F.col("reason").isNotNull())


def reasons(copies: DataFrame) -> DataFrame:
    """The rejects among all `copies` of files (see ``catalog.file_copies``): each name whose first copy can't be loaded."""
    judged = copies.withColumn("all_empty", F.length("content") == 0)
    judged = judged.select("name", "order", reject_reason(judged).alias("reason"))
    return judged.groupBy("name").agg(F.min_by("reason", "order").alias("reason")).where("reason is not null")


def loaded_names(loaded_files: DataFrame) -> DataFrame:
    """The names recorded as loaded, as a one-column frame ``name``."""
    return loaded_files.select(F.col("filename").alias("name")).where(F.col("name").isNotNull())


def new_by_file(names: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Rows of `names` whose name is not recorded as loaded (exact match)."""
    return names.join(loaded_names(loaded_files), "name", "left_anti")


def new_by_experiment(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Catalogued files whose experiment has no loaded file.

    The loaded names are split into experiment keys by the same rule as the
    catalogue; names that cannot be split are ignored.
    """
    known = cat.with_keys(loaded_names(loaded_files)).where("ok").select(*cat.EXPERIMENT_KEY).distinct()
    return files.where("ok").join(known, cat.EXPERIMENT_KEY, "left_anti")


def load_status(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Status of every distinct file: skipped, rejected (with reason) or loaded.

    `files` is the keyed catalogue of all delivered names.  The rule reads
    the kind from the name's prefix and checks only the field count, so a
    name with a known prefix but unreadable keys is rejected as ``name``.
    """
    flag = loaded_names(loaded_files).distinct().withColumn("_known", F.lit(True))
    f = files.join(flag, "name", "left")
    prefix = F.substring_index(F.col("name"), "_", 1)
    kind = F.when(prefix.isin(*cat.KINDS), prefix)
    reason = (
        F.when(kind.isNull(), "unknown kind")
        .when(~F.col("ok"), "name")
        .when(F.col("all_empty"), "empty")
        .when(~accepted(F.col("kind"), F.col("content")), "content")
    )
    status = F.when(F.col("_known"), "skipped").when(reason.isNotNull(), "rejected").otherwise("loaded")
    return f.select(
        "name", kind.alias("kind"), status.alias("status"),
        F.when(F.col("_known").isNull(), reason).alias("reason"),
        "first_uploaded_at", "ok", "target", "interface", "container_ts", "node_id",
    )


def _dedupe_key(kind: str) -> list[Column]:
    if kind == "dig":
        return [F.col("resolver_ip"), F.col("resolver_name")]
    return [F.col("dst_ip"), F.col("protocol")]


def dedupe_measurements(artifacts: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """Copies of a measurement dropped in favour of the first, by each table's unique key.

    `parsed` maps a kind to its header table (``name`` plus key columns).
    Copies are the artifacts rows of one key, ordered by (uploaded_at,
    source, filename); rows with a NULL key part never collide.  The winner
    per key is found with a map-side combining aggregation, so a key with
    many copies is reduced before the shuffle.
    """
    keyed = None
    for kind, df in parsed.items():
        cols = [cat.experiment_id()] + _dedupe_key(kind)
        k = df.select(
            "name",
            F.lit(kind).alias("table"),
            F.to_json(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])).alias("key"),
            F.greatest(*[c.isNull().cast("int") for c in cols]).alias("_null"),
        )
        keyed = k if keyed is None else keyed.unionByName(k)
    rows = artifacts.select("source", file_name().alias("name"), "filename", "uploaded_at")
    j = rows.join(keyed.where(F.col("_null") == 0).drop("_null"), "name")
    order = F.struct("uploaded_at", "source", "filename")
    win = j.groupBy("table", "key").agg(F.min_by(F.struct("source", "name"), order).alias("w"))
    per = j.groupBy("table", "key", "source", "name").agg(F.count(F.lit(1)).alias("n"))
    m = per.join(win, ["table", "key"])
    is_winner = (F.col("source") == F.col("w.source")) & (F.col("name") == F.col("w.name"))
    dropped = m.where(~is_winner | (F.col("n") > 1))
    return dropped.select(
        "source", "name", F.col("w.source").alias("kept_source"), F.col("w.name").alias("kept_name")
    ).distinct()


def orphans(packet_stems: DataFrame, fetch_names: DataFrame, experiment_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Captures without a fetch and experiments of nodes missing from the inventory."""
    stems = packet_stems.select("stem").where(F.col("stem").isNotNull()).distinct()
    fetch_stems = fetch_names.select(cat.name_stem(F.col("name")).alias("stem"))
    p = stems.join(fetch_stems, "stem", "left_anti").select(F.lit("packets").alias("check"), F.col("stem").alias("item"))
    en = experiment_nodes.select("node_id").where(F.col("node_id").isNotNull()).distinct()
    n = en.join(nodes.select("node_id"), "node_id", "left_anti").select(
        F.lit("node").alias("check"), F.col("node_id").cast("string").alias("item")
    )
    return p.unionByName(n)


IPV4_OR_6 = r"^(\d{1,3}(\.\d{1,3}){3}|[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*)$"


def conform(df: DataFrame, schema: T.StructType, keys: list[str], addresses: tuple[str, ...] = ()) -> DataFrame:
    """Cast `df` to `schema`, add absent columns as NULL, and list each row's problems.

    Adds ``issues``: ``null_key:<col>`` for a NULL key column,
    ``invalid:<col>`` where a present value does not cast to its type, and
    ``address:<col>`` for an address column that is neither IPv4 nor IPv6.
    """
    exprs, checks = [], []
    for f in schema.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            cast = src.try_cast(f.dataType) if src is not None else None
            exprs.append(cast.alias(f.name))
            checks.append(F.when(src.isNotNull() & cast.isNull(), F.lit("invalid:" + f.name)))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    for k in keys:
        checks.append(F.when(F.col(k).isNull(), F.lit("null_key:" + k)) if k in df.columns else F.lit("null_key:" + k))
    for a in addresses:
        if a in df.columns:
            checks.append(F.when(F.col(a).isNotNull() & ~F.col(a).rlike(IPV4_OR_6), F.lit("address:" + a)))
    issues = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    return df.select(*exprs, issues.alias("issues"))
