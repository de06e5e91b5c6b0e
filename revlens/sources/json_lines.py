"""Exports with one JSON object per line: finding damaged lines, checking fields, importing whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: JSON types that fit each column type (names as in ``schema_of_variant``). Nulls fit all; whole numbers pass as decimals.
_FITTING = {T.StringType(): "STRING|VOID", T.LongType(): "BIGINT|VOID",
            T.DoubleType(): r"BIGINT|DOUBLE|VOID|DECIMAL\(.*\)"}


def parse_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, fields`` of every line that isn't blank; ``fields`` is null where the line is no JSON object."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line")).where(~F.col("line").rlike(r"^\s*\z"))
    return lines.withColumn("fields", F.when(F.col("line").rlike(r"^\s*\{"), F.try_parse_json("line")))


def _field(name: str, kind: str) -> Column:
    return F.try_variant_get("fields", f"$.{name}", kind)


def check_fields(parsed: DataFrame, declared: T.StructType, where: str) -> tuple[int, int]:
    """Numbers of objects and of damaged lines, from one pass.

    Raises if no object has one of the declared fields, or if a value has another type.
    """
    kinds = {f.name: F.schema_of_variant(_field(f.name, "variant")) for f in declared}
    found = parsed.agg(
        F.count("fields").alias("objects"), F.count_if(F.col("fields").isNull()).alias("damaged"),
        *[F.count(kinds[f.name]).alias(f"has_{f.name}") for f in declared],
        *[F.max(F.when(~kinds[f.name].rlike(f"^({_FITTING[f.dataType]})$"), kinds[f.name])).alias(f"wrong_{f.name}")
          for f in declared]).first()
    for field in declared if found["objects"] else ():
        if not found[f"has_{field.name}"]:
            raise ValueError(f"{where}: missing column {field.name!r}")
        if found[f"wrong_{field.name}"]:
            raise TypeError(f"{where}: column {field.name!r} holds {found[f'wrong_{field.name}']}, "
                            f"expected {field.dataType.simpleString()}")
    return found["objects"], found["damaged"]


def import_json_tables(spark: SparkSession, exports: dict[str, str], declared: dict[str, T.StructType],
                       out_dir: str) -> DataFrame:
    """Import exports (table name to path) as typed Parquet tables; return ``table, rows, rejected``.

    All exports are checked before anything is written, so a missing or mistyped
    field leaves no output. Each table goes to ``<out_dir>/<name>.parquet``, and
    its damaged lines, unchanged, to ``<out_dir>/damaged/<name>``.
    """
    parsed = {name: parse_lines(spark, path) for name, path in exports.items()}
    counts = [(name, *check_fields(parsed[name], declared[name], path)) for name, path in exports.items()]
    for name, lines in parsed.items():
        columns = [_field(f.name, f.dataType.simpleString()).alias(f.name) for f in declared[name]]
        lines.where("fields is not null").select(*columns).write.parquet(f"{out_dir}/{name}.parquet")
        lines.where("fields is null").select("line").write.option("lineSep", "\n").text(f"{out_dir}/damaged/{name}")
    return spark.createDataFrame(counts, "table string, rows bigint, rejected bigint")
