"""Samples of rows that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(key: str, share: Column | float) -> Column:
    """Whether a row is among `share` of all, chosen by a hash of `key`; shares may be as small as numbers get."""
    return F.xxhash64(key).cast("double") / 2.0**64 + 0.5 <= share
