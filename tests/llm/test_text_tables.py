"""The operators on small tables: nulls, empty and long texts, repeated rows, clashing columns, no rows. All texts are made up."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellmeter.llm import components, fingerprints, jobs, language, line_dedup, packing, personal_data, quality, secret_scan, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one shared line here\nand a second one\n\nthen a third line"


def prose(rng, words, n):
    return " ".join(rng.choices(words, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages, copies, near copies, shared passages and odd rows, with columns named as results are."""
    rng = random.Random(1)
    en = "the house and of to in water that river with for was on are under his they at be this".split()
    de = "das haus und der wasser den fluss mit für war auf sind unter sein sie bei dies nicht ein".split()
    rows = [(i, "\n".join(prose(rng, de if i % 3 == 0 else en, 40) for _ in range(5)), "de" if i % 3 == 0 else "en") for i in range(60)]
    rows += [(60 + i, rows[7][1], "en") for i in range(20)]
    rows += [(80, rows[8][1].replace("water", "Water", 1) + " end", "en"), (81, PASSAGE + "\n" + rows[1][1][:90], "en"), (82, rows[2][1][:90] + "\n" + PASSAGE, "en")]
    rows += [(90, None, "en"), (91, "", None), (92, " \n\t", "en"), (93, "x" * 300_000, None), (94, "word " * 30_000, "en"), (None, "no id at all", None), (None, None, None)]
    rows += [(95, "repeated row with mail a@b.example", "en")] * 2
    table = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)
    clash = "fingerprint spans removed_lines component_id kept score bits node key word n high low group lent".split()
    return table.withColumns({c: F.lit("taken") for c in clash}).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    out = defaultdict(list)
    for r in df.collect():
        out[r["doc_id"]].append(r)
    return out


def test_repeated_passages_go_from_later_documents(docs, empty):
    got = by_id(line_dedup.remove_repeated_lines(docs))
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert got[7][0]["text"] == text[7] and got[7][0]["removed_lines"] == 0
    assert all(got[i][0]["text"] == "" and got[i][0]["removed_lines"] == 5 for i in range(60, 80))
    assert got[81][0]["text"] == text[81] and got[82][0]["text"] == text[82].split("\n")[0]
    assert got[90][0]["text"] is None and got[91][0]["text"] == "" and len(got[95]) == len(got[None]) == 2
    assert got[7][0]["group"] == "taken" and line_dedup.remove_repeated_lines(empty).count() == 0


def test_a_document_repeated_within_itself(spark):
    df = spark.createDataFrame([(1, "a\nb\nc\nd\na\nb\nc\ne"), (2, "x\nx\nx\nx\nx")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(df).collect()} == {1: "a\nb\nc\nd\ne", 2: "x\nx\nx"}


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, empty):
    got = by_id(simhash.near_duplicates(docs))
    ids = [i for i in got if i is not None]
    bits = {i: int(got[i][0]["fingerprint"], 16) for i in ids}
    group = {i: i for i in ids}
    for _ in ids:
        group = {i: min(group[j] for j in ids if (bits[i] ^ bits[j]).bit_count() <= 3) for i in ids}
    assert {i: got[i][0]["component_id"] for i in ids} == group
    assert got[60][0]["component_id"] == 7 and got[91][0]["component_id"] == 90
    assert bits[1] == simhash.simhash(docs.where("doc_id = 1").first()["text"])
    assert simhash.near_duplicates(empty).count() == 0


def test_links_find_every_close_pair(spark):
    rng = random.Random(6)
    bits = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for b in list(bits):
        for _ in range(6):
            for place in rng.sample(range(64), rng.randint(1, 4)):
                b ^= 1 << place
            bits.add(b)
    bits = sorted(bits)
    nodes = spark.createDataFrame([(i, b - 2**64 if b >> 63 else b) for i, b in enumerate(bits)], "node long, bits long")
    for distance in (0, 1, 2, 3):
        wanted = {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits)) if (bits[i] ^ bits[j]).bit_count() <= distance}
        for parts in (2, 4, 8):
            assert {tuple(r) for r in simhash.links(nodes, distance, parts).collect()} == wanted
    assert [simhash.key_parts(n) for n in (0, 10**6, 10**9, 10**11)] == [2, 2, 4, 8]
    with pytest.raises(ValueError):
        simhash.links(nodes, 4)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = chain + star + [(5, 5), (300, 299), (299, 300), (301, 300)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 260)}, 300: 299, 301: 299}


def test_edited_fingerprints_follow_descending_ids(spark, docs, empty):
    df = spark.createDataFrame([(i * i, f"{i} " * i) for i in range(40)] + [(5000, None)], "doc_id long, text string")
    for rows in (4, 5000):
        near = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(df, ["text"], rows).collect()}
        ids = sorted(near, reverse=True)
        text = {r["doc_id"]: r["text"] for r in df.collect()}
        assert len(ids) == 41 and all(near[i] == text[ids[(k + 1) % 41]] for k, i in enumerate(ids))
    got = by_id(fingerprints.edited_fingerprints(docs))
    assert sum(map(len, got.values())) == docs.count()
    assert got[60][0]["fingerprint"] == got[7][0]["fingerprint"] and got[90][0]["fingerprint"] == got[91][0]["fingerprint"]
    assert got[70][0]["near_next"] == 1.0 and got[90][0]["n_chars"] == 0
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_packing_is_whole_and_gapless(docs, empty):
    words = jobs.vocabulary(jobs.WORDS)
    rows = packing.pack(docs, words, size=64).collect()
    at = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at[r["sequence_id"]]
        at[r["sequence_id"]] += r["length"]
    # No two sequences could have been one.
    assert max(at.values()) <= 64 and sum(sorted(at.values())[:2]) > 64
    assert [r["length"] for r in rows if r["doc_id"] in (90, 91, 92)] == [1, 1, 1]
    assert sum(r["length"] for r in rows if r["doc_id"] == 94) == 30_001 and sum(r["doc_id"] is None for r in rows) == 2
    assert packing.pack(empty, words).count() == 0


def test_languages(docs, empty):
    pieces = jobs.vocabulary(jobs.PIECES)
    model = language.learn(docs.where("doc_id % 4 <> 2"), pieces)
    got = {r["doc_id"]: r for r in docs.select("doc_id", "lang", language.predict(F.col("text"), model).alias("p")).collect()}
    assert all(got[i]["p"]["lang"] == got[i]["lang"] and got[i]["p"]["score"] > 0.9 for i in range(60))
    assert [tuple(got[i]["p"]) for i in (90, 91, 92)] == [("und", 0.0)] * 3
    nothing = language.learn(empty, pieces)
    assert docs.where("doc_id = 1").select(language.predict(F.col("text"), nothing).alias("p")).first()["p"]["lang"] == "und"


def test_personal_data_and_secrets(docs, empty):
    got = by_id(personal_data.personal_data(docs))
    assert [(r["n_email"], r["spans"]) for r in got[95]] == [(1, "email:23:34")] * 2 and got[90][0]["spans"] == ""
    secrets = by_id(secret_scan.secrets(docs.withColumn("text", F.when(F.col("doc_id") == 3, "Password: 'hunter-22' x").otherwise(F.col("text")))))
    assert (secrets[3][0]["n_assign"], secrets[3][0]["spans"]) == (1, "assign:0:20") and secrets[93][0]["spans"] == ""
    assert personal_data.personal_data(empty).count() == secret_scan.secrets(empty).count() == 0
    masked = docs.where("doc_id in (90, 95)").select(personal_data.redacted(F.col("text"), []).alias("t")).collect()
    assert {r["t"] for r in masked} == {None, "repeated row with mail [email]"}


def test_short_keys_are_found_among_many_slugs_and_paths(spark):
    # The keys are drawn at random for this test.
    rng = random.Random(6)
    words = "the quick router guide for beginners install python packages from summer holiday photo album how to bake bread with whole wheat flour".split()
    rows = [(i, prose(rng, words, 200)) for i in range(50)]
    rows += [(1000 + i, "see " + rng.choice("-/_").join(rng.choices(words, k=rng.randint(5, 8)))) for i in range(12_000)]
    alphabets = [secret_scan.ALPHABETS[a] for a in ("base64", "base64url", "base32", "lower")]
    keys = {100_000 + i: "".join(rng.choices(alphabets[i % 4], k=rng.choice([20, 24, 32, 40]))) for i in range(120)}
    rows += [(i, "use " + key) for i, key in keys.items()]
    got = secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("spans <> ''").collect()
    found = {r["doc_id"] for r in got}
    assert len(found & set(keys)) >= 108 and len(found - set(keys)) <= 2


def test_quality_is_calibrated_on_labels(spark, docs, empty):
    rng = random.Random(2)
    junk = [(1000 + i, " ".join(w + rng.choice(["$$$", "%%", "###"]) for w in prose(rng, "alpha beta gamma delta".split(), 60).split())) for i in range(9)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(junk, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in [*range(0, 60, 2), *range(1000, 1005)]] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = by_id(quality.judge(df, labels))
    assert all(got[i][0]["kept"] for i in range(60)) and not any(got[i][0]["kept"] for i in [*range(1000, 1009), 90, 91, 93, 94])
    assert quality.judge(empty, labels).count() == 0
    assert all(r["kept"] != r["base_failed"] for r in quality.judge(df, labels.limit(0)).collect())


def test_labels_alone_tell_which_texts_are_junk(spark):
    # The junk is made up for this test: very long words, or a tiny vocabulary.
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = [(i, prose(rng, words, rng.randint(80, 200))) for i in range(400)]
    rows += [(1000 + i, " ".join("".join(rng.choices("abcdefgh", k=50)) for _ in range(100))) for i in range(20)]
    rows += [(2000 + i, " ".join(w for _ in range(50) for w in (rng.choice(["ab", "cde", "fg"]), rng.choice(["hij", "kl", "mn"])))) for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in rows if i % 2 == 0], "doc_id long, quality int")
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("not base_failed").collect()
    good, junk = ([r["kept"] for r in got if (r["doc_id"] < 1000) == side] for side in (True, False))
    assert sum(good) >= 396 and len(junk) >= 38 and sum(junk) <= 1


def test_the_least_fit_comes_from_all_documents(spark):
    found = spark.range(20_000).select(F.lit("xx").alias("lang"), F.struct(F.lit("xx").alias("lang"), F.col("id").cast("double").alias("fit")).alias("found"))
    assert abs(language.least_fit(found)["xx"] - (3 * 20 - 2 * 10_000)) < 5


def test_texts_in_unknown_languages_go(spark, docs):
    rng = random.Random(13)
    other = "talo ja vesi joki silta kanssa varten oli päällä alla hänen he luona olla tämä yksi".split()
    rows = [(5000 + i, prose(rng, other, 60), None, "s", 0) for i in range(5)]
    known = docs.select("doc_id", "text", "lang", "source", "n_chars").where("doc_id < 60")
    kept = corpus_pipeline.keep_known_languages(spark, known.unionByName(spark.createDataFrame(rows, SCHEMA)), "")
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_pipeline_keeps_one_of_each_group(spark, docs, tmp_path):
    columns = SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    docs.select(columns).write.parquet(str(tmp_path / "documents.parquet"))
    step, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        step = stage(spark, step, str(tmp_path)).cache()
        seen[name] = by_id(step)
        if name != "packing":
            assert step.columns == columns
    assert not {90, 91, 92} & set(seen["language"]) and set(range(80)) <= set(seen["language"])
    assert set(range(60)) <= set(seen["repeated lines"]) and not set(range(60, 80)) & set(seen["repeated lines"])
    assert seen["personal data"][95][0]["text"] == "repeated row with mail [email]" and seen["personal data"][95][0]["n_chars"] == 30
    assert set(seen["packing"]) == set(seen["near-duplicates"])
    none = corpus_pipeline.drop_near_duplicates(spark, docs.select(columns).limit(0), "")
    assert none.count() == 0


def test_jobs_cover_the_whole_tables(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    held = jobs.detect_language(spark, sf0001).join(docs, "doc_id").where("held_out and lang is not null")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 20 and right > 0.95
    assert jobs.piece_ids(spark, sf0001).where("same_text").count() == docs.count()
    assert jobs.page_text(spark, sf0001).where("n_chars > 0").count() == spark.read.parquet(os.path.join(sf0001, "pages.parquet")).count()
