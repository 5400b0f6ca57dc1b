"""Latency reports against plain Python over the measurements and contexts they are built from."""

import math
from collections import defaultdict
from statistics import fmean

from cellmeter.plans import extract, labels


def least(values, share):
    return sorted(values)[math.ceil(share * len(values)) - 1] if values else None


def test_resolver_latency(spark, sf0001):
    context = {r["name"]: r for r in labels.enrich_dns(spark, sf0001).where("context_ok").collect()}
    groups = defaultdict(list)
    for r in extract.dns_lookups(spark, sf0001).collect():
        if c := context.get(r["name"]):
            groups[r["resolver_name"], c["operator"], c["network_technology"]].append(r["query_time_ms"])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in labels.resolver_latency_by_operator(spark, sf0001).collect()}
    assert groups and set(got) == set(groups)
    for key, times in groups.items():
        known = [t for t in times if t is not None]
        n, mean, p50, p95, most = got[key]
        assert (n, p50, p95, most) == (len(times), least(known, 0.5), least(known, 0.95), max(known, default=None))
        assert mean is None if not known else math.isclose(mean, fmean(known))


def test_handshakes(spark, sf0001):
    context = {r["name"].removesuffix(".curl"): r for r in labels.inherit_fetch_context(spark, sf0001).where("context_ok").collect()}
    groups = defaultdict(list)
    for r in extract.packet_handshake(spark, sf0001).collect():
        if c := context.get(r["stem"]):
            groups[c["operator"], c["protocol"]].append(r["handshake_s"])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in labels.handshake_by_operator(spark, sf0001).collect()}
    assert set(got) == set(groups)
    for key, times in groups.items():
        known = [t for t in times if t is not None]
        n, done, mean, p50 = got[key]
        assert (n, done, p50) == (len(times), len(known), least(known, 0.5)) and (not known or math.isclose(mean, fmean(known)))
