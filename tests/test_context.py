"""The enrichment rule on its boundary cases: a run [1000, 1010] and samples around it."""

import random

import pytest

from cellmeter.operators import context as ctx

A = ("192.0.2.100", 99901, "Example Mobile Netwo", 5, 3)
B = ("192.0.2.101", 99901, "Example Mobile Netwo", 5, 3)
N = (None, None, None, None, None)

# (samples as (time, state), context_ok, gap_before_s, gap_after_s, has donor)
CASES = [
    ([(990.25, A), (1025.75, A)], True, 19, 25, True),
    ([(1000, A), (1010, A)], True, 10, 10, False),
    ([(990, A), (1020, A)], True, 20, 20, True),
    ([(990, A), (1019.9, A)], True, 20, 19, False),
    ([(710, A), (1300, A)], True, 300, 300, True),
    ([(709.5, A), (1020, A)], False, None, None, False),
    ([(990, A), (1300.5, A)], False, None, None, False),
    ([(1005, A), (1020, A)], False, None, None, False),
    ([(990, A), (1005, A)], False, None, None, False),
    ([(990, A), (1020, B)], False, None, None, False),
    ([(990, A), (1005, B), (1020, A)], False, None, None, False),
    ([(990, A), (1003, A), (1006, B), (1020, A)], True, 20, 20, True),
    ([(990, N), (1020, N)], True, 20, 20, True),
]


@pytest.fixture(scope="module")
def enriched(spark):
    runs, samples = [], []
    for node, (ss, *_rest) in enumerate(CASES):
        runs.append((f"run{node}", "traceroute", node, "usb0", 1000, 1010, "h.example", 900, "198.51.100.7"))
        for t, st in ss:
            samples.append((node, "usb0", float(t), *st))
        # A sample of another interface must never count.
        samples.append((node, "usb1", 1000.0, *B))
    r = spark.createDataFrame(runs, "name string, kind string, node_id int, interface string, start_ts bigint, "
                                    "end_ts bigint, target string, container_ts bigint, dst_ip string")
    s = spark.createDataFrame(samples, "node_id int, interface_name string, ts double, ip_address string, "
                                       "imsi_mccmnc int, operator string, device_mode int, device_state int")
    return ctx.enrich(r, s).cache()


def test_boundary_cases(enriched):
    got = {r["name"]: r for r in enriched.collect()}
    for i, (_s, ok, gb, ga, _d) in enumerate(CASES):
        r = got[f"run{i}"]
        assert (r.context_ok, r.gap_before_s, r.gap_after_s) == (ok, gb, ga), i
        if ok:
            assert r.network_technology == (None if r.operator is None and i == 12 else "5")
        else:
            assert r.operator is None and r.sample_before_ts is None


def test_the_bounded_lookup_agrees_on_random_runs(spark):
    rng = random.Random(5)
    states = [A, B, N]
    samples = {(rng.randint(1, 2), rng.choice(["usb0", "usb1"]), rng.randint(0, 40_000) / 4) for _ in range(500)}
    runs = [(f"r{i}", rng.randint(1, 2), rng.choice(["usb0", "usb1", None]), s := rng.randint(0, 10_000), s + rng.choice([0, 5, 100, 299, 300, 301, 900])) for i in range(700)]
    r = spark.createDataFrame(runs, "name string, node_id int, interface string, start_ts bigint, end_ts bigint")
    rows = [(*k, *rng.choices(states, [30, 1, 1])[0]) for k in sorted(samples)]
    s = spark.createDataFrame(rows, "node_id int, interface_name string, ts double, ip_address string, imsi_mccmnc int, operator string, device_mode int, device_state int")
    wanted = ctx.enrich(r, s).select("name", *ctx.CONTEXT_COLUMNS)
    got = ctx.enrich_bounded(r, s).select("name", *ctx.CONTEXT_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))
    assert wanted.where("context_ok").count() > 50


def test_reasons(enriched):
    got = {r["name"]: r["reason"] for r in enriched.collect()}
    assert got["run5"] == "far" and got["run7"] == "missing" and got["run9"] == "changed" and got["run0"] == "ok"


def test_donors_and_inheritance(spark, enriched):
    donors = ctx.donors(enriched)
    names = {r["donor"]["name"] for r in donors.collect()}
    assert names == {f"run{i}" for i, c in enumerate(CASES) if c[4]}
    pings = spark.createDataFrame(
        [(f"ping{i}", "h.example", "usb0", 900, i, "198.51.100.7") for i in range(len(CASES))] +
        [("lonely", "h.example", "usb0", 900, 0, "198.51.100.8")],
        "name string, target string, interface string, container_ts bigint, node_id int, dst_ip string")
    inh = {r["name"]: r for r in ctx.inherit_context(pings, donors).collect()}
    assert len(inh) == len(CASES) + 1
    assert inh["lonely"].context_ok is None
    assert inh["ping0"].context_ok is True and inh["ping0"].gap_after_s is None and inh["ping0"].operator == A[2]
    assert inh["ping1"].context_ok is None
    syn = {r["name"]: r for r in ctx.synced(pings, donors).collect()}
    assert set(syn) == {f"ping{i}" for i, c in enumerate(CASES) if c[4]}
    assert syn["ping0"].gap_before_s == 19 and syn["ping0"].gap_after_s == 25


def test_pending(enriched):
    p = ctx.pending(enriched).collect()
    assert {r["name"] for r in p} == {f"run{i}" for i, c in enumerate(CASES) if not c[1]}
