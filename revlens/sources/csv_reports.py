"""Reports as headed CSV files.

Reports are written as one CSV file with a header row per folder, keeping the
row order of the DataFrame. Quotes are escaped by doubling, surrounding spaces
are kept, nulls are written as nothing and empty strings as ``""``, so names
with quotes, commas, leading spaces and non-ASCII letters read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_report(df: DataFrame, path: str, single_file: bool = True, overwrite: bool = False,
                     order: tuple[tuple[str, bool], ...] = ()) -> None:
    """Write ``df`` as a headed CSV report in folder ``path``.

    With ``single_file`` the finished rows go to one writer task, which sorts
    them by ``order`` (columns, each with whether it ascends; nulls come last),
    since rows arrive there in any order. The write fails if the folder exists
    unless ``overwrite`` is set.
    """
    keys = [F.asc_nulls_last(name) if ascending else F.desc_nulls_last(name) for name, ascending in order]
    out = df.repartition(1) if single_file else df
    if single_file and keys:
        out = out.sortWithinPartitions(*keys)
    (out.write.mode("overwrite" if overwrite else "errorifexists")
        .options(**_CSV_OPTIONS).csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_csv_report`` back with its column types.

    The writer marks an empty string as ``""`` and a null as nothing. Reading
    with a null marker that cannot occur in a written field (a NUL character)
    keeps the two apart: ``""`` reads as the empty string and a bare empty
    field as null.
    """
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("nullValue", "\u0000").option("multiLine", "true").option("mode", "FAILFAST").csv(path))
