"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, root), works on all
that the step before kept, and returns the columns of `documents`; the last one
returns the packed pieces. `run` writes each step's result and reads it back
for the next, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import jobs, language, line_dedup, packing, personal_data, simhash
from cellmeter.llm.spans import pattern_counts, span_table
from cellmeter.llm.storage import stored
from cellmeter.sources.tables import read_table

#: Documents whose language is less certain than this go.
LEAST_SCORE = 0.5


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with the given columns, and n_chars as the length of the present text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in a language known from the others; fill in `lang` where it is missing.

    Unless `lang` confirms the language found, the text must also fit it as well as labelled ones do.
    """
    model = language.learn(jobs.learning_rows(docs), jobs.vocabulary(jobs.PIECES))
    found = stored(docs.withColumn("_found", language.predict(F.col("text"), model, with_fit=True)), "corpus-languages-found")
    written = F.coalesce(F.col("lang") == F.col("_found.lang"), F.lit(False))
    for lang, least in language.least_fit(jobs.learning_rows(found).select("lang", F.col("_found").alias("found"))).items():
        written |= (F.col("_found.lang") == lang) & (F.col("_found.fit") >= least)
    kept = found.where((F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= LEAST_SCORE) & written)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages out that an earlier document has; drop documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return with_text(cut.where(left), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; rows without doc_id stay."""
    groups = simhash.near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in square brackets."""
    spans = span_table(docs, personal_data.find_spans, "personal-data")
    accepted = personal_data.train(pattern_counts(spans))
    return with_text(docs.withColumn("text", personal_data.redacted(F.col("text"), accepted)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 4,096 tokens."""
    return packing.pack(docs, jobs.vocabulary(jobs.WORDS))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` table under `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
