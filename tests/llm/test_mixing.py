"""Mixing sources, against the rules applied one document at a time. All texts are made up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellmeter.llm.mixing import mix, targets


def shares(sizes, weights=(5, 2, 1), share=1.5, copies=2):
    """The target of each source, by giving out what is over until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        rest = total - sum(full.values())
        given = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: copies * sizes[s] for s in open_ if given[s] > copies * sizes[s]}
        if not over:
            return full | given
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["hot"] * 6 + ["b", "c", "Ä", "z", None])) for i in range(3000)]
    rows += [(3000, None, "b"), (3001, "", "b"), (3002, " \n", None), (3003, None, "empty source"), (3004, "one", "tiny"), (None, "no id", "c"), (7, "same row", "c"), (7, "same row", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.withColumns({c: F.lit("taken") for c in ("size", "target", "key", "rank", "finish", "_at", "_part", "upto")}).repartition(5)


def test_sources_come_near_their_targets(docs):
    got = mix(docs).collect()
    assert len(got) == docs.count()
    sizes, taken, longest = defaultdict(int), defaultdict(int), max(r["size"] for r in got)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    wanted = shares(sizes)
    for r in got:
        assert r["target"] == pytest.approx(wanted[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - wanted[s]) <= 2 * longest for s in sizes)
    assert 0 <= 1.5 * sum(sizes.values()) - sum(taken.values()) <= longest


def test_copies_are_taken_in_the_order_of_their_finish_times(docs):
    rows = [r for r in mix(docs).collect() if r["size"]]
    last = max(t for r in rows for t in r["finish"][: r["taken"] // r["size"]])
    first_left = min((t for r in rows for t in r["finish"][r["taken"] // r["size"] :]), default=last)
    assert last <= first_left
    own = defaultdict(list)
    for r in rows:
        own[r["source"]].append((r["finish"][0], r["size"], r["target"]))
    for queue in own.values():
        given = 0
        for finish, size, target in sorted(queue):
            given += size
            assert finish == pytest.approx(given / target)


def test_runs_agree_however_the_rows_are_dealt(docs):
    def as_set(df):
        return sorted(map(str, df.collect()))

    assert as_set(mix(docs)) == as_set(mix(docs.repartition(11, "text")))


def test_targets_are_reshared(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 5}
    got = {r["source"]: r["target"] for r in targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    assert got == pytest.approx(shares(sizes)) and got["a"] == 20


def test_without_words_or_rows(spark):
    none = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [(r["size"], r["taken"], r["target"]) for r in mix(none).collect()] == [(0, 0, 0.0)] * 2
    assert mix(none.limit(0)).count() == 0
    single = spark.createDataFrame([(1, "a b", "s"), (2, "c d", "s")], "doc_id long, text string, source string")
    assert sum(r["taken"] for r in mix(single).collect()) == 6
