"""Loading the raw tables of one folder for the queries.

Tables are ``<dir>/<name>.parquet`` by default, or JSON lines
(``<dir>/<name>.json``) with ``fmt="json"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import EXPORTS
from revlens.sources.tables import read_table, table_path


def business(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(tables_dir, "business", fmt), "business", fmt)


def checkin(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(tables_dir, "checkin", fmt), "checkin", fmt)


def review(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(tables_dir, "review", fmt), "review", fmt)


def reviewer(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(tables_dir, "reviewer", fmt), "reviewer", fmt)


def whole(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with all columns of the site's exports, in stored order, for jobs that write it anew."""
    path = table_path(tables_dir, name)
    rows = read_table(spark, path, name, declared=EXPORTS[name])
    return rows.select(*[c for c in spark.read.parquet(path).columns if c in rows.columns])
