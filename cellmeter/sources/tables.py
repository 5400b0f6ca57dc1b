"""Access to tables stored as Parquet, on any file system that Spark reads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("artifacts", "modem_log_lines", "packet_exports", "bus_messages", "nodes", "loaded_files")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists in the store it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def few_tasks(spark: SparkSession) -> int:
    """A few tasks for each core."""
    return max(64, 4 * spark.sparkContext.defaultParallelism)


def in_few_tasks(files: DataFrame) -> DataFrame:
    """Rows of many small `files`, read by a few tasks for each core: Spark plans one for every 32 files or so."""
    return files.coalesce(few_tasks(files.sparkSession))


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark lists many folders by a few tasks for each core; by default it starts one for each folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), few_tasks(spark))))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root`, stored either as `name.parquet` or as a folder `name`."""
    path = f"{root.rstrip('/')}/{name}"
    return spark.read.parquet(path if path_exists(spark, path) else f"{path}.parquet")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table written at `path`, or None if there is none or it holds no rows yet.

    Any other problem, such as damaged files, is raised: taking it for an
    empty table would make a load store everything again.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
