"""Comma-separated list columns (check-in times, friend ids)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_length(c: Column | str) -> Column:
    """Number of comma-separated pieces, counted as Java's ``String.split(",")`` does.

    Commas at the very end are removed first (Java drops trailing empty pieces),
    so ``"a,b,"`` has 2 pieces, a string of only commas has 0, and the empty
    string has 1. Blank or malformed pieces in the middle still count. The count
    is taken from the number of commas, without building an array. Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r",+\z", "")
    commas = F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit("")))
    return (F.when((stripped == "") & (c != ""), F.lit(0))
            .otherwise(commas + 1)
            .cast("bigint"))


def split_trimmed(c: Column | str) -> Column:
    """The comma-separated pieces of a string, each trimmed of spaces, blanks dropped."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.transform(F.split(c, ","), lambda p: F.trim(p)), lambda p: p != "")
