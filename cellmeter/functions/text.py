"""Text helpers built from Spark built-ins only, so they stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nullif_empty(c: Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.when(c != "", c)


def regex_group(c: Column, pattern: str, group: int = 1) -> Column:
    """regexp_extract that gives NULL instead of '' when nothing matched."""
    return nullif_empty(F.regexp_extract(c, pattern, group))


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, CR)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def line_array(content: Column) -> Column:
    """The text split on newlines, as an array of lines."""
    return F.split(content, "\n")


def tokens(line: Column) -> Column:
    """White-space separated tokens of a line, without empty tokens."""
    return F.filter(F.split(strip_ws(line), r"\s+"), lambda t: t != "")


def digits_only(c: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return c.rlike(r"^[0-9]+$")


def first_line_matching(lines: Column, predicate) -> Column:
    """First element of `lines` satisfying `predicate`, NULL if none does."""
    return F.try_element_at(F.filter(lines, predicate), F.lit(1))


def first_of_list(c: Column) -> Column:
    """First value of a comma-separated list field, NULL when empty."""
    return nullif_empty(F.substring_index(c, ",", 1))


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable.

    Column expressions referenced inside higher-order lambdas are evaluated
    again for every element; binding them first keeps array parsing linear.
    """
    return F.get(F.transform(F.array(value), body), 0)
