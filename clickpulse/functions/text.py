"""Blank tests and comma-separated id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is null or every character is at most U+0020
# (space, tab and the other control characters), the set Java's trim removes.
# Spark's own trim only removes spaces, so the test is a pattern instead.
NON_BLANK_CHAR = r"[^\x00-\x20]"


def not_blank(c: Column) -> Column:
    """True when ``c`` holds at least one character above U+0020; never null."""
    return F.coalesce(c.rlike(NON_BLANK_CHAR), F.lit(False))


def is_blank(c: Column) -> Column:
    return ~not_blank(c)


def id_tokens(c: Column) -> Column:
    """The comma-separated tokens of ``c`` as written, empty tokens dropped.

    Tokens are not trimmed (``' 7'`` stays ``' 7'``) and repeats are kept.
    """
    return F.filter(F.split(c, ",", -1), lambda t: t != F.lit(""))


def trimmed(c: Column) -> Column:
    """``c`` without the blank characters at its start and end."""
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
