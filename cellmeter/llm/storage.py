"""Intermediate tables, written once and read by the steps that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellmeter.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and return it as read from there.

    What was computed survives the loss of executors, and later steps read it
    instead of computing it again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
