"""Helpers for operators that take a table with any columns besides those that they need."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import work_dir


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with the needed columns only, the others in one struct; and how to bring them back.

    An operator's own column names thus never meet the caller's. The second
    result takes a table made from the first, and the names of the columns that
    the operator adds; those replace columns of the caller with the same name.
    """
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in docs.columns}
    rest = [c for c in docs.columns if c not in needed]
    packed = docs.select(*[c for c in docs.columns if c in needed], *([F.struct(*[quoted[c] for c in rest]).alias("_rest")] if rest else []))

    def bring_back(result: DataFrame, added: Sequence[str] = ()) -> DataFrame:
        return result.select(*[F.col(c) if c in needed else F.col("_rest")[c].alias(c) for c in docs.columns if c not in added], *added)

    return packed, bring_back


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written once to a new shared folder; later steps read only the columns that they need."""
    folder = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
