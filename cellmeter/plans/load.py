"""Loading jobs: result files and telemetry into stored, day-partitioned tables.

Each job reads the campaign's input tables, decides per file or line what
to load, writes the tables under an output folder and returns a report.
The query form ``(spark, root)`` writes under a fresh folder inside the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import catalog as cat
from cellmeter.operators import quality
from cellmeter.operators import telemetry as tel
from cellmeter.operators.fleet import day_of
from cellmeter.plans import tables as tbl
from cellmeter.plans.campaign import Campaign
from cellmeter.session import scratch_path
from cellmeter.sources.artifacts import file_name
from cellmeter.sources.logs import numbered_lines
from cellmeter.sources.tables import in_few_tasks, read_stored

STATUS_OUTPUT = ["name", "kind", "status", "reason"]


# --- library functions ------------------------------------------------------

def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex}"


def unseen(rows: DataFrame, path: str, key: list[str], load_id: str) -> DataFrame:
    """The `rows` whose `key` no other load has stored at `path`; null equals null."""
    stored = read_stored(rows.sparkSession, path)
    if stored is None:
        return rows
    stored = stored.where(F.col(tbl.LOAD) != load_id).select(*[F.col(k).alias(f"_{k}") for k in key])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    return rows.join(stored, same, "left_anti")


def record_loaded(names: DataFrame, loaded_path: str) -> None:
    """Append newly loaded names to the loaded-files table at `loaded_path`."""
    names.select(F.col("name").alias("filename"), F.current_timestamp().alias("loaded_at")).write.mode(
        "append"
    ).parquet(loaded_path)


def load_archives(c: Campaign, out: str, loaded_path: str | None = None, load_id: str | None = None) -> DataFrame:
    """Load every new result file of `c` into the tables under `out`, beside what earlier loads stored.

    Writes the measurement tables, the status of every delivered name and the
    rejects, then records the loaded names (last, so a failed run records
    nothing). Running a load again under its `load_id` replaces its rows.
    Returns the status of every delivered name.
    """
    load_id = load_id or new_load_id()
    new = Campaign(c.spark, c.root, samples=c._samples, new_only=True, artifacts=c._artifacts,
                   loaded_files=c._loaded_files).keep_files()
    try:
        tbl.write_tables(tbl.build_tables(new), out, load_id)
    finally:
        new.release()
    tbl.write_load(c.status, f"{out}/status", load_id)
    written = c.spark.read.schema(f"{ddl(c.status)}, {tbl.LOAD} string").parquet(f"{out}/status")
    status = written.where(F.col(tbl.LOAD) == load_id).drop(tbl.LOAD)
    tbl.write_load(status.where("status = 'rejected'").select("name", "reason"), f"{out}/rejects", load_id)
    if loaded_path is not None:
        record_loaded(status.where("status = 'loaded'"), loaded_path)
    return status


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def stored_experiments(spark: SparkSession, out: str) -> DataFrame:
    """The experiments under `out`, each with the files of all its loads or batches."""
    names = spark.read.parquet(f"{out}/status").where("status <> 'skipped'").select("name").distinct()
    return cat.experiments(cat.with_keys(names))


def load_telemetry(lines: DataFrame, out: str, load_id: str | None = None) -> DataFrame:
    """Load telemetry lines into ``modem_samples`` under `out`, skipping samples already stored.

    Unusable lines go to ``telemetry_quarantine`` with their reason, beside
    those of earlier loads. What another load has stored is not written again,
    so loading the same lines twice leaves both tables unchanged.
    """
    load_id = load_id or new_load_id()
    path, aside = f"{out}/modem_samples", f"{out}/telemetry_quarantine"
    samples = tel.modem_samples(lines).withColumn("day", day_of(F.col("ts")))
    new = tbl.conformed("modem_samples", unseen(samples, path, tel.SAMPLE_KEY, load_id)).drop("issues")
    tbl.write_load(new.sortWithinPartitions("day", "node_id", "interface_name", "ts"), path, load_id, ("day",))
    tbl.write_load(unseen(tel.telemetry_rejects(lines), aside, ["log_file", "line_no"], load_id), aside, load_id)
    return lines.sparkSession.read.schema(ddl(new)).parquet(path)


LOG_FILES = "path string, modified timestamp, log_file string, node_id int, lines long, stored long, repeated long, rejected long"


def load_log_folder(spark: SparkSession, folder: str, out: str, load_id: str | None = None) -> None:
    """Load the telemetry log files below `folder` that no earlier load has recorded; the files stay where they are.

    New samples go to ``modem_samples`` under `out`, unusable lines with their
    place and reason to ``telemetry_quarantine``, and each file with its counts
    to ``log_files``, last; Spark doesn't see empty files. What a load that broke off has written is replaced,
    since only recorded loads count (see `log_table`).
    """
    load_id = load_id or new_load_id()
    done = log_table(spark, out, "log_files", LOG_FILES).where(F.col(tbl.LOAD) != load_id).select("path", "modified")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = in_few_tasks(listed.select("path", F.col("modificationTime").alias("modified")))
    files = listed.join(done, ["path", "modified"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    oldest = files.agg(F.min(F.unix_micros("modified"))).scalar()
    if oldest is None:
        return
    if done.where(F.col("modified") >= F.timestamp_micros(F.lit(oldest))).isEmpty():
        new_lines = numbered_lines(spark, folder, since=oldest)
    else:  # new files lie among files as recent that are recorded, so only their names tell them apart
        new_lines = numbered_lines(spark, [r["path"] for r in files.select("path").collect()])
    judged = tel.judged_lines(new_lines).persist(StorageLevel.MEMORY_AND_DISK)
    first = tel.first_per_key(judged.where("reason is null"), tel.SAMPLE_KEY, ["log_file", "line_no"], [*tel.SAMPLE_COLUMNS, "log_file"])
    known = log_table(spark, out, "modem_samples", "node_id int, interface_name string, ts double").where(F.col(tbl.LOAD) != load_id)
    same = reduce(Column.__and__, [first[k].eqNullSafe(known[k]) for k in tel.SAMPLE_KEY])
    new = first.join(known, same, "left_anti").withColumn("day", day_of(F.col("ts"))).persist(StorageLevel.MEMORY_AND_DISK)

    tbl.write_table(tbl.conformed("modem_samples", new).drop("issues"), f"{out}/modem_samples", ["node_id", "interface_name", "ts"], load_id)
    tbl.write_load(judged.where("reason is not null").select("log_file", "line_no", "reason"), f"{out}/telemetry_quarantine", load_id)
    lines = judged.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"))
    stored = new.groupBy("log_file").agg(F.count(F.lit(1)).alias("stored"))
    named = files.withColumn("log_file", F.url_decode(F.substring_index("path", "/", -1)))
    counts = named.join(lines, "log_file").join(stored, "log_file", "left").fillna(0, ["stored"])
    repeated = F.col("lines") - F.col("rejected") - F.col("stored")
    report = counts.select("path", "modified", "log_file", tel.node_of_log(F.col("log_file")).alias("node_id"), "lines", "stored", repeated.alias("repeated"), "rejected")
    tbl.write_load(report, f"{out}/log_files", load_id)
    for kept in (new, judged, files):
        kept.unpersist()


def log_table(spark: SparkSession, out: str, table: str, columns: str) -> DataFrame:
    """The rows of `table` under `out` from all recorded loads of log files."""

    def found(name: str, schema: str) -> DataFrame:
        stored = read_stored(spark, f"{out}/{name}")
        return spark.createDataFrame([], f"{schema}, {tbl.LOAD} string") if stored is None else stored

    return found(table, columns).join(found("log_files", LOG_FILES).select(tbl.LOAD).distinct(), tbl.LOAD, "left_semi")


def day_counts(paths: dict[str, str], spark: SparkSession) -> DataFrame:
    """Rows stored per table and day partition."""
    out = None
    for name, p in paths.items():
        d = spark.read.parquet(p).groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "day", "rows"
        )
        out = d if out is None else out.unionByName(d)
    return out


# --- jobs -------------------------------------------------------------------

def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every result file that cannot be loaded, with the reason."""
    return quality.reasons(Campaign(spark, root).copies)


def new_artifacts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Delivered file names not yet recorded as loaded."""
    c = Campaign(spark, root)
    names = c.artifacts.select(file_name().alias("name")).distinct()
    return quality.new_by_file(names, c.loaded_files)


def new_artifacts_by_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Files of experiments none of whose files were loaded before."""
    c = Campaign(spark, root)
    return quality.new_by_experiment(c.names, c.loaded_files).select("name")


def load_result_archives(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivered result files into the measurement tables; status per file."""
    c = Campaign(spark, root)
    out = scratch_path(spark, "load_result_archives")
    loaded_path = f"{out}/loaded_files"
    c.loaded_files.write.mode("overwrite").parquet(loaded_path)
    return load_archives(c, out, loaded_path).select(*STATUS_OUTPUT)


def incremental_archive_load(spark: SparkSession, root: str) -> DataFrame:
    """Load only files not yet recorded as loaded; the newly loaded files with first arrival."""
    c = Campaign(spark, root)
    out = scratch_path(spark, "incremental_archive_load")
    loaded_path = f"{out}/loaded_files"
    c.loaded_files.write.mode("overwrite").parquet(loaded_path)
    status = load_archives(c, out, loaded_path)
    return status.where(F.col("status") == "loaded").select("name", "kind", "first_uploaded_at")


def dedupe_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Artifacts rows dropped as later copies of a measurement, with the copy kept."""
    c = Campaign(spark, root).keep_files()
    parsed = {
        "dig": c.lookups.select("name", *cat.EXPERIMENT_KEY, "resolver_ip", "resolver_name"),
        "traceroute": c.traceroutes.select("name", *cat.EXPERIMENT_KEY, "dst_ip", "protocol"),
        "fping": c.pings.select("name", *cat.EXPERIMENT_KEY, "dst_ip", "protocol"),
        "fetch": c.fetches.select("name", *cat.EXPERIMENT_KEY, "dst_ip", "protocol"),
    }
    return quality.dedupe_measurements(c.artifacts, parsed)


def orphans(spark: SparkSession, root: str) -> DataFrame:
    """Captures without a fetch, and experiments of nodes missing from the inventory."""
    c = Campaign(spark, root)
    return quality.orphans(c.packets, c.fetches.select("name"), cat.experiments(c.names), c.table("nodes"))


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Problems found when casting every loaded table to its fixed schema, counted per kind."""
    c = Campaign(spark, root).keep_text()
    tables = tbl.build_tables(c)
    tables["modem_samples"] = c.samples.withColumn("day", day_of(F.col("ts")))
    out = None
    for name, df in tables.items():
        r = tbl.conformed(name, df).select(F.lit(name).alias("table_name"), "issues")
        out = r if out is None else out.unionByName(r)
    per = out.select("table_name", F.explode_outer("issues").alias("issue"))
    return per.groupBy("table_name", F.coalesce("issue", F.lit("ok")).alias("issue")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def write_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write every loaded table partitioned by day and count the stored rows per day."""
    c = Campaign(spark, root, new_only=True).keep_files()
    out = scratch_path(spark, "write_tables")
    tables = tbl.build_tables(c)
    tables["modem_samples"] = c.samples.withColumn("day", day_of(F.col("ts")))
    try:
        paths = tbl.write_tables(tables, out)
    finally:
        c.release()
    return day_counts(paths, spark)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late result files and samples arrive, per node and day of the event."""
    c = Campaign(spark, root)
    f = c.names.where("ok").select(
        F.lit("artifact").alias("source_kind"), "node_id", F.col("container_ts").cast("double").alias("t"),
        (F.unix_micros("first_uploaded_at") / 1e6 - F.col("container_ts")).alias("delay"),
    )
    s = c.samples.select(
        F.lit("sample").alias("source_kind"), "node_id", F.col("ts").alias("t"),
        (F.unix_micros("uploaded_at") / 1e6 - F.col("ts")).alias("delay"),
    )
    return f.unionByName(s).groupBy("source_kind", "node_id", day_of(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("items"),
        F.max("delay").alias("max_delay_s"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late"),
    )


def load_modem_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Load telemetry lines into the de-duplicated sample table; the stored samples."""
    c = Campaign(spark, root)
    out = scratch_path(spark, "load_modem_telemetry")
    stored = load_telemetry(c.log_lines, out)
    return stored.select(
        "node_id", "interface_name", "ts", "internal_interface", "ip_address", "imsi_mccmnc", "operator",
        "device_mode", "device_state",
    )
