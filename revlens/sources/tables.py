"""Scans of the four raw tables with declared schemas.

Each scan names exactly the columns the jobs use, so Parquet reads only those
columns and filters push down to the scan. A required column that is missing or
has another type, be it in one of many Parquet files, is an error rather than a
column of silent nulls. JSON lines (the original export format) are read with
the same declared schema, after the same check of the fields of all lines.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.schemas import TABLES
from revlens.sources.files import modified_millis
from revlens.sources.json_lines import check_fields, parse_lines

_WIDENING = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(),),
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside a folder of tables (``<dir>/<name>.<fmt>``)."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def validate_columns(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise if a declared column is missing from ``found`` or has an incompatible type."""
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise ValueError(f"{where}: missing column {field.name!r}")
        actual = by_name[field.name]
        if actual != field.dataType and actual not in _WIDENING.get(field.dataType, ()):
            raise TypeError(f"{where}: column {field.name!r} is {actual.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")


# Per column type, a value that no table holds, as SQL.
_ABSENT = {T.StringType(): "'\U0010ffff\U0010ffff'", T.LongType(): "CAST('-9223372036854775808' AS BIGINT)",
           T.DoubleType(): "CAST('-1.7976931348623157E308' AS DOUBLE)"}


def check_every_file(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise if a declared column is missing from any of the Parquet files under ``path``.

    Such a column reads as its default, here a value that no table holds. A job
    looks for these values; in complete files the statistics in the footers rule
    them out, so their data is not read.
    """
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _ABSENT[f.dataType],
                                                                    "CURRENT_DEFAULT": _ABSENT[f.dataType]}) for f in declared])
    absent = {f.name: F.col(f.name) == F.expr(_ABSENT[f.dataType]) for f in declared}
    found = (spark.read.schema(marked).parquet(path).where(reduce(or_, absent.values()))
             .select(F.col("_metadata.file_path").alias("file"), *[c.alias(n) for n, c in absent.items()]).first())
    if found:
        raise ValueError(f"{found['file']}: missing column {next(n for n in declared.names if found[n])!r}")


# Footer checks already passed in this process: (application, path, modification time, columns ...).
_CHECKED: set[tuple[str | int, ...]] = set()


def read_table(spark: SparkSession, path: str, entity: str, fmt: str = "parquet",
               declared: T.StructType | None = None) -> DataFrame:
    """Read one raw table (``business``, ``checkin``, ``review`` or ``reviewer``).

    Returns exactly the declared columns (those the reports use, if not given),
    every row kept, values unchanged.
    A Parquet table's files are checked once per session and table version
    (its modification time), so repeated reads of one table stay cheap.
    """
    declared = declared or TABLES[entity]
    if fmt == "parquet":
        key = (spark.sparkContext.applicationId, path, modified_millis(spark, path), *declared.names)
        if key not in _CHECKED:
            validate_columns(spark.read.parquet(path).schema, declared, path)
            check_every_file(spark, path, declared)
            _CHECKED.add(key)
        return spark.read.schema(declared).parquet(path)
    if fmt == "json":
        check_fields(parse_lines(spark, path), declared, path)
        return spark.read.schema(declared).option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported table format {fmt!r}")


def read_tables(spark: SparkSession, tables_dir: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several raw tables from one folder, keyed by name."""
    return {n: read_table(spark, table_path(tables_dir, n, fmt), n, fmt) for n in names}


def read_json_table(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read one raw table exported as JSON lines, with its declared schema."""
    return read_table(spark, path, entity, fmt="json")
