"""Repeating stretches of words against a search over all periods. All texts are made up."""

import random

from pyspark.sql import functions as F

from cellmeter.llm.periodic_runs import _found, periodic_runs, repetition_report


def all_runs(words):
    """(start, period, length) of every run, by trying every period at every word."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - i >= max(6, 4 * p):
                found.setdefault((i, end + p), p)
            i = max(end, i + 1)
    return sorted((a, p, b - a) for (a, b), p in found.items())


def without_repetitions(words, runs):
    return [w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, p, n in runs)]


def test_runs_of_many_random_texts():
    rng = random.Random(4)
    for _ in range(600):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = []
            for _ in range(rng.randint(0, 12)):
                part = [f"w{rng.randrange(rng.choice([1, 2, 3, 5]))}" for _ in range(rng.randint(1, 9))]
                words += part * rng.choice([1, 1, 2, 3, 4, 5, 9])
                words = words[: len(words) - rng.randint(0, 2)]
            texts.append(words)
        for words, (n, runs, kept) in zip(texts, _found([" ".join(w).encode() for w in texts])):
            wanted = all_runs(words)
            assert n == len(words)
            assert [(r["start"], r["period"], r["length"]) for r in runs] == wanted
            assert kept.decode().split() == without_repetitions(words, wanted)


def test_odd_rows(spark):
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "a a a a a"), (5, "a a a a a a"), (6, "x\ta  b\na b a b a b y"), (6, "x\ta  b\na b a b a b y"),
        (7, "no " * 200_000), (8, "one word " * 6), (None, "b " * 7), (9, "c d c d c d c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("taken") for c in ("runs", "start", "r", "best")})
    got = [(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in repetition_report(docs).collect()]
    none = (None,) * 4
    assert got == [
        (1, 0, *none), (2, 0, *none), (3, 0, *none), (4, 0, *none), (5, 1, 0, 6, 1, 6000), (6, 1, 1, 8, 2, 4000), (6, 1, 1, 8, 2, 4000),
        (7, 1, 0, 200_000, 1, 200_000_000), (8, 1, 0, 6, 1, 6000), (None, 1, 0, 7, 1, 7000), (9, 0, *none),
    ]
    kept = docs.select("doc_id", periodic_runs(F.col("text")).alias("p")).where("doc_id in (1, 6)").collect()
    assert [r["p"]["collapsed"] for r in kept] == ["", "x a b y", "x a b y"]
    assert repetition_report(docs.limit(0)).count() == 0


def test_of_equally_long_runs_the_first_is_reported(spark):
    docs = spark.createDataFrame([(1, "a a a a a a z b b b b b b")], "doc_id long, text string")
    got = repetition_report(docs).first()
    assert (got["n_runs"], got["start"], got["period"]) == (2, 0, 1)
