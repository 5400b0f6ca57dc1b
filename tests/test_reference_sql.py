"""The Spark jobs against independent DuckDB SQL over the same input tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from cellmeter.plans import extract, labels, load, telemetry
from cellmeter.plans import reference_sql as sql

JOBS = [
    (load.new_artifacts_by_file, sql.NEW_ARTIFACTS_BY_FILE),
    (extract.read_packet_exports, sql.READ_PACKET_EXPORTS),
    (telemetry.modem_samples, sql.MODEM_SAMPLES),
    (telemetry.telemetry_rejects, sql.TELEMETRY_REJECTS),
    (telemetry.segment_modem_log, sql.SEGMENT_MODEM_LOG),
    (telemetry.signal_quality_daily, sql.SIGNAL_QUALITY_DAILY),
    (telemetry.stale_feeds, sql.STALE_FEEDS),
    (telemetry.interface_topology, sql.INTERFACE_TOPOLOGY),
    (telemetry.rank_interfaces, sql.RANK_INTERFACES),
    (telemetry.preferred_modem_address, sql.PREFERRED_MODEM_ADDRESS),
    (labels.enrich_traceroutes, sql.ENRICH_TRACEROUTES),
    (labels.sample_before, sql.SAMPLE_BEFORE),
    (labels.sample_after, sql.SAMPLE_AFTER),
    (labels.first_sample_within, sql.FIRST_SAMPLE_WITHIN),
    (labels.context_check, sql.CONTEXT_CHECK),
    (extract.catalog_artifacts, sql.CATALOG_ARTIFACTS),
    (extract.experiments, sql.EXPERIMENTS),
]
TABLES = ["artifacts", "modem_log_lines", "packet_exports", "bus_messages", "nodes", "loaded_files"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def reference_rows(root, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    res = con.execute(query)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def compare(spark, root, job, query):
    cols, want = reference_rows(root, query)
    got = [tuple(_norm(r[c]) for c in cols) for r in job(spark, root).collect()]
    return sorted(got, key=_key), sorted(want, key=_key)


@pytest.mark.parametrize("job, query", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_matches_reference(spark, data_dir, job, query, scale):
    got, want = compare(spark, os.path.join(data_dir, scale), job, query)
    assert got == want
