"""Lazy views of one campaign's tables, shared by the jobs.

Nothing here runs a Spark action; every property is a lazily planned
DataFrame, so a job only reads the columns and tables it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from cellmeter.operators import catalog as cat
from cellmeter.operators import context as ctx
from cellmeter.operators import dns, fetch, ping, quality, telemetry, traceroute
from cellmeter.sources.tables import read_table


#: What a timed run needs to be labelled, beside its name and address.
TIMES = [*cat.EXPERIMENT_KEY, "start_ts", "end_ts"]


class Campaign:
    """The input tables under `root` and the measurement tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, samples: DataFrame | None = None, new_only: bool = False,
                 artifacts: DataFrame | None = None, loaded_files: DataFrame | None = None,
                 files: DataFrame | None = None):
        """With `new_only`, files recorded in ``loaded_files`` are left out, as a load does.

        `samples`, `artifacts` and `loaded_files` replace the stored inputs of
        the same name, for example with one micro-batch of a stream; `files`
        replaces the catalogue made from the artifacts.
        """
        self.spark = spark
        self.root = root
        self._samples = samples
        self.new_only = new_only
        self._artifacts = artifacts
        self._loaded_files = loaded_files
        self._files = files
        #: Whether measurements keep their text, for jobs that derive several tables from it.
        self.with_text = files is not None
        self._kept: list[DataFrame] = []

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # --- result files -------------------------------------------------------
    @cached_property
    def artifacts(self) -> DataFrame:
        return self._artifacts if self._artifacts is not None else self.table("artifacts")

    @cached_property
    def loaded_files(self) -> DataFrame:
        return self._loaded_files if self._loaded_files is not None else self.table("loaded_files")

    @cached_property
    def all_files(self) -> DataFrame:
        """One keyed row per distinct measurement-file name with its first usable copy."""
        return self._files if self._files is not None else cat.catalog_artifacts(self.artifacts)

    @cached_property
    def files(self) -> DataFrame:
        """The catalogued files this view works on: all, or only those not yet loaded."""
        if self.new_only:
            return quality.new_by_file(self.all_files, self.loaded_files)
        return self.all_files

    def keep_files(self) -> "Campaign":
        """Persist the catalogued files for a job that derives several tables from them.

        The cache spills to disk and is rebuilt from lineage if an executor
        is lost; call :meth:`release` when the job is done.
        """
        self._keep(self.files)
        return self.keep_text()

    def keep_labels(self) -> "Campaign":
        """Persist the modem states and the labelled runs, for a job that writes several tables from them.

        Without it Spark decodes all telemetry again for each table.
        """
        self._keep(self.states, self.enriched_lookups, self.enriched_traceroutes)
        return self

    def _keep(self, *tables: DataFrame) -> None:
        self._kept += [df.persist(StorageLevel.MEMORY_AND_DISK) for df in tables]

    def keep_text(self) -> "Campaign":
        """Let the measurements keep their text; call this before any of them is used."""
        self.with_text = True
        return self

    def release(self) -> None:
        while self._kept:
            self._kept.pop().unpersist()

    @cached_property
    def status(self) -> DataFrame:
        """Load status of every delivered name: loaded, rejected or skipped."""
        return quality.load_status(self.all_files, self.loaded_files)

    @cached_property
    def names(self) -> DataFrame:
        """One keyed row per distinct measurement-file name, without text."""
        return cat.file_names(self.artifacts)

    @cached_property
    def copies(self) -> DataFrame:
        return cat.file_copies(self.artifacts)

    def parsed(self, parse: Callable[[DataFrame, bool], DataFrame], columns: list[str] | None = None) -> DataFrame:
        """One row per measurement that `parse` accepts, from the first copy of its file.

        With `columns`, Spark parses and shuffles no others; the text stays if measurements keep it.
        """
        if self.with_text:
            return parse(self.files, False)
        rows = parse(self.copies, True).drop("content")
        if columns is not None:
            rows = rows.select("name", "order", "accepted", "source", "uploaded_at", *columns)
        found = cat.first_copies(rows)
        return quality.new_by_file(found, self.loaded_files) if self.new_only else found

    @cached_property
    def lookups(self) -> DataFrame:
        return self.parsed(dns.dns_lookups)

    @cached_property
    def lookup_headers(self) -> DataFrame:
        """The lookups without their records."""
        return self.parsed(lambda files, rejected: dns.dns_lookups(files, rejected).drop("records"))

    @cached_property
    def traceroutes(self) -> DataFrame:
        return self.parsed(traceroute.traceroutes)

    @cached_property
    def traceroutes_with_hops(self) -> DataFrame:
        return self.parsed(lambda files, rejected: traceroute.with_hops(traceroute.traceroutes(files, rejected)))

    @cached_property
    def traceroutes_with_named_hops(self) -> DataFrame:
        return self.parsed(lambda files, rejected: traceroute.with_hops(traceroute.traceroutes(files, rejected), named=True))

    @cached_property
    def pings(self) -> DataFrame:
        return self.parsed(ping.pings)

    @cached_property
    def pings_with_probes(self) -> DataFrame:
        return self.parsed(lambda files, rejected: ping.with_probes(ping.pings(files, rejected)))

    @cached_property
    def fetches(self) -> DataFrame:
        return self.parsed(fetch.fetches)

    @cached_property
    def answers(self) -> DataFrame:
        return dns.answer_addresses(self.lookups)

    # --- packets ------------------------------------------------------------
    @cached_property
    def packets(self) -> DataFrame:
        return fetch.fetch_packets(self.table("packet_exports"))

    @cached_property
    def linked_packets(self) -> DataFrame:
        return fetch.link_packets(self.packets, self.fetches)

    # --- telemetry ----------------------------------------------------------
    @cached_property
    def log_lines(self) -> DataFrame:
        return self.table("modem_log_lines")

    @cached_property
    def samples(self) -> DataFrame:
        if self._samples is not None:
            return self._samples
        return telemetry.modem_samples(self.log_lines)

    @cached_property
    def states(self) -> DataFrame:
        """The samples with their state and signal only, for jobs that look up modem states."""
        return self._samples if self._samples is not None else telemetry.modem_states(self.log_lines)

    # --- labelling ----------------------------------------------------------
    def runs(self, df: DataFrame, kind: str) -> DataFrame:
        """Narrow run rows: only what the bracket and the donor match need."""
        return df.select(
            "name", F.lit(kind).alias("kind"), "node_id", "interface", "start_ts", "end_ts",
            "target", "container_ts", F.col("dst_ip") if "dst_ip" in df.columns else F.lit(None).cast("string").alias("dst_ip"),
        )

    @cached_property
    def enriched_traceroutes(self) -> DataFrame:
        return ctx.enrich_bounded(self.runs(self.parsed(traceroute.traceroutes, [*TIMES, "dst_ip"]), "traceroute"), self.states)

    @cached_property
    def enriched_lookups(self) -> DataFrame:
        return ctx.enrich_bounded(self.runs(self.parsed(dns.dns_lookups, [*TIMES, "dst_ip"]), "dig"), self.states)

    @cached_property
    def checked_traceroutes(self) -> DataFrame:
        """The context decision of every traceroute with its reason."""
        return ctx.enrich(self.runs(self.traceroutes, "traceroute"), self.states)

    @cached_property
    def donors(self) -> DataFrame:
        return ctx.donors(self.enriched_traceroutes)
