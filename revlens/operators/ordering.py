"""Global positions and running totals without moving all rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` runs in a single task.
Here the rows are range-partitioned by the sort instead; each row gets its
place inside its partition, and a table with one row per partition (its size
and totals) supplies the offsets, through a broadcast whose size is the
partition count. The sorted rows are checkpointed once so that the offsets and
the rows come from the same materialised sort, whatever adaptive execution
does to the partitions later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_root


def _placed(df: DataFrame, order: list[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return (df.orderBy(*order)
            .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
            .checkpoint())


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 0-based position in the total order ``order`` (which should break all ties)."""
    placed = _placed(df, order)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first"))
            .drop("_part", "_pos", "_first", "_offset"))


def running_sums(df: DataFrame, order: list[Column], cols: list[str], suffix: str = "_running") -> DataFrame:
    """``df`` with, for each column ``c`` of ``cols``, ``c + suffix``: its sum over all rows up to this one."""
    placed = _placed(df, order)
    totals = placed.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in cols])
    # Each window group is one partition of the sort, so no task holds more than its partition.
    local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = placed.join(F.broadcast(offsets), "_part")
    for c in cols:
        out = out.withColumn(c + suffix, F.col(f"_o_{c}") + F.sum(c).over(local))
    return out.drop("_part", "_pos", *[f"_o_{c}" for c in cols])
