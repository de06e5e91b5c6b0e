"""Tables that grow by merging deliveries, one row per key, divided into parts such as months.

Rows with equal keys are copies of each other. A merge adds the rows whose key
is not stored yet. It writes the parts that get new rows anew and leaves the
others where they are; a small table of contents, replaced as a whole, says
where each part lies. Nothing is deleted, and readers see a merge completely or
not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.session import checkpoint_root
from revlens.sources.versions import current_version, write_version


def _contents(spark: SparkSession, folder: str) -> dict[str, str]:
    """Folder of each part."""
    path = current_version(spark, f"{folder}/contents")
    return {r["part"]: r["path"] for r in spark.read.parquet(path).collect()} if path else {}


def _read(spark: SparkSession, folder: str, schema: T.StructType, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("merge", T.StringType())])
    return spark.read.schema(stored).option("basePath", f"{folder}/data").parquet(*paths).select(*schema.names)


def read_merged(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows of a merged table; none if nothing was merged yet."""
    return _read(spark, folder, schema, sorted(_contents(spark, folder).values()))


def merge_rows(rows: DataFrame, folder: str, key: str, part: str) -> int:
    """Merge ``rows`` into the table in ``folder``; return how many were new.

    ``part`` is a string column without nulls and with few values; rows with
    equal keys have equal parts, so a key is only looked for in its own part.
    """
    spark, schema = rows.sparkSession, rows.schema
    checkpoint_root(spark)
    contents = _contents(spark, folder)
    arriving = [r[0] for r in rows.select(part).distinct().collect()]
    stored = _read(spark, folder, schema, [contents[p] for p in arriving if p in contents])
    new = rows.dropDuplicates([key]).join(stored.select(key), key, "left_anti").select(*schema.names).checkpoint()
    touched = {r[part]: r["count"] for r in new.groupBy(part).count().collect()}
    if not touched:
        return 0
    target = f"{folder}/data/merge={uuid.uuid4().hex}"
    whole = new.unionByName(_read(spark, folder, schema, [contents[p] for p in touched if p in contents]))
    # By range, a busy part is spread over tasks and a quiet one stays in one file.
    whole.repartitionByRange(part, key).write.partitionBy(part).parquet(target)
    contents |= {p: f"{target}/{part}={p}" for p in touched}
    table = spark.createDataFrame(sorted(contents.items()), "part string, path string").coalesce(1)
    write_version(spark, f"{folder}/contents", table.write.parquet)
    return sum(touched.values())
