"""Result files: one row per file of a measurement archive.

The campaign's nodes write one text file per measurement and ship them in
``.tar.gz`` archives.  Everything downstream works on a table of
``(source, filename, content, uploaded_at)`` rows, however the files arrive:
already tabled, as loose files in a folder, or inside archives.
"""

from __future__ import annotations

import gzip
import io
import re
import tarfile
import zlib
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.sources.tables import in_few_tasks

MEASUREMENT_SUFFIX = r"\.(txt|curl)$"

MEMBER_SCHEMA = "path string, arrived timestamp, place int, member string, content string, error string"


def file_name(filename_col: str = "filename"):
    """The file's name: its member path without the leading ``results/``."""
    return F.regexp_replace(F.col(filename_col), r"^results/", "")


def read_artifacts(artifacts: DataFrame) -> DataFrame:
    """One row per distinct (source, filename) of measurement text or fetch log.

    Exact duplicate rows (an archive delivered twice) count once; content is
    kept unchanged, including empty text.
    """
    return (
        artifacts.where(F.col("filename").rlike(MEASUREMENT_SUFFIX))
        .groupBy("source", "filename")
        .agg(
            F.min_by(F.struct("content", "uploaded_at"), F.struct("uploaded_at", "content")).alias("w")
        )
        .select("source", file_name().alias("name"), "w.content", "w.uploaded_at")
    )


def read_artifact_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read loose ``.txt`` and ``.curl`` result files below `path` as artifact rows."""
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{txt,curl}")
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("fname"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            F.col("value").alias("content"),
        )
    )
    return df.select(
        F.regexp_replace("file_path", r"/[^/]*$", "").alias("source"),
        F.concat(F.lit("results/"), F.col("fname")).alias("filename"),
        "content",
        "uploaded_at",
    )


def archive_files(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every ``.tar.gz`` file below `root` (or the files listed there), with its bytes."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.tar.gz")
    return found.load(root)


def path_below(root: str, path: Column) -> Column:
    """`path` without the folder `root`, whichever way the two name the file system."""
    return F.regexp_replace(path, "^.*?" + re.escape(re.sub(r"^\w+:/*", "/", root).rstrip("/")) + "/", "")


def unpack(archives: DataFrame, suffixes: tuple[str, ...] = (".txt", ".curl", ".csv")) -> DataFrame:
    """Unpack archives (path, modificationTime, content) on the executors.

    One row for each archive, with a NULL member and the error if it is
    damaged, and one row per distinct member with one of `suffixes`, with its
    place among the members by name and text. An archive is read to its end
    first, which verifies its checksum: a damaged one gives no member at all.
    An archive must fit in a task's memory.
    """

    # Defined here so it is shipped to the executors by value, with no
    # import of this package needed there.
    def members(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["path", "arrived", "place", "member", "content", "error"]
        rows, chars = [], 0
        for pdf in pdf_iter:
            for path, arrived, data in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                found, error = set(), None
                try:
                    with tarfile.open(fileobj=io.BytesIO(gzip.decompress(data)), mode="r:") as tar:
                        for m in tar:
                            if m.isfile() and m.name.endswith(suffixes):
                                found.add((m.name, tar.extractfile(m).read().decode("utf-8", errors="replace")))
                except (tarfile.TarError, zlib.error, OSError, EOFError, ValueError) as e:
                    found, error = set(), f"{type(e).__name__}: {e}"
                rows.append((path, arrived, 0, None, None, error))
                rows += ((path, arrived, i, *m, None) for i, m in enumerate(sorted(found), 1))
                chars += sum(len(text) for _, text in found)
                if chars > 1 << 22:  # small archives leave together
                    yield pd.DataFrame(rows, columns=columns)
                    rows, chars = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return in_few_tasks(archives.select("path", "modificationTime", "content")).mapInPandas(members, MEMBER_SCHEMA)


def read_archives(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Members of the archives below `root` and the list of corrupt archives.

    Returns ``(members, corrupt)``: members has ``path, member, content``;
    corrupt has ``path, reason``.  Folders are searched recursively.
    """
    rows = unpack(archive_files(spark, root)).withColumn("path", path_below(root, F.col("path")))
    members = rows.where(F.col("member").isNotNull()).select("path", "member", "content")
    corrupt = rows.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return members, corrupt
