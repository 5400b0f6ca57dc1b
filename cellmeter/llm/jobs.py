"""The operators applied to the tables under one root folder.

Each job takes ``(spark, root)`` and covers every row and the whole of every
text. Vocabulary files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import fingerprints, html_text, language, line_dedup, mixing, packing, personal_data, piece_codec, quality, secret_scan, simhash, whitening
from cellmeter.llm.pieces import read_file
from cellmeter.sources.tables import read_table

PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


def vocabulary(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return read_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages found in an earlier one: doc_id, text, removed_lines."""
    return line_dedup.remove_repeated_lines(_documents(spark, root).select("doc_id", "text"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text: doc_id, n_ids, ids, same_text."""
    found = _documents(spark, root).select("doc_id", piece_codec.encode_and_compare(F.col("text"), vocabulary(PIECES)).alias("p"))
    return found.select("doc_id", F.size("p.ids").alias("n_ids"), "p.ids", "p.same_text")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return fingerprints.edited_fingerprints(_documents(spark, root))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.personal_data(_documents(spark, root))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are running text, by rules and an isolation forest calibrated on the labels."""
    return quality.judge(_documents(spark, root), read_table(spark, root, "labels"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4,096 tokens."""
    return packing.pack(_documents(spark, root), vocabulary(WORDS))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    pages = read_table(spark, root, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, root))


def learning_rows(docs: DataFrame) -> DataFrame:
    """The documents that languages are learned from: three quarters by checksum, the rest measures accuracy."""
    return docs.where(~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from those not held out: doc_id, held_out, lang_pred, score."""
    docs = _documents(spark, root)
    model = language.learn(learning_rows(docs), vocabulary(PIECES))
    found = docs.select("doc_id", held_out().alias("held_out"), language.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return secret_scan.secrets(_documents(spark, root))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    return mixing.mix(_documents(spark, root)).drop("source", "finish")


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of every embedding, one row each, with the variance that the component explains."""
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    each = found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")
