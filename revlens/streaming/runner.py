"""Starting, running and reading back checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.sources.files import child_names, is_file, path_exists


def stream_source(spark: SparkSession, path: str) -> str:
    """A path that a file stream can watch.

    File streams watch folders. A single file is watched through a glob that
    matches only that file (its last character as a one-letter class).
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the files of a table, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source(spark, path))


def start_update(aggregate: DataFrame, result_path: str, checkpoint: str, keys: list[str],
                 snapshot_every: int | None = 20, available_now: bool = True,
                 processing_time: str | None = None,
                 publish: Callable[[SparkSession, int], None] | None = None) -> StreamingQuery:
    """Run a streaming aggregation that writes only the groups each batch changed.

    Batch ``b`` appends its changed groups (with their new totals) to
    ``result_path/changes/batch=b``; ``read_latest`` merges them into the
    current table by keeping each group's row from its latest batch. Every
    ``snapshot_every`` batches the merged table is also written to
    ``result_path/snapshots/upto=b``, so a reader merges one snapshot and the
    changes after it, not the whole history. Outputs committed before a
    restart are not written again, and a replayed batch carries the same
    totals, so nothing is lost or counted twice. Nothing is ever deleted.
    ``publish(spark, batch_id)``, when given, runs after each batch's output is
    stored, for example to rewrite a report built from the merged table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{result_path}/changes/batch={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            # A replayed batch is stored already, but its state only commits if its rows are read.
            batch.write.format("noop").mode("overwrite").save()
        else:
            batch.write.mode("append").parquet(target)
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            snapshot = f"{result_path}/snapshots/upto={batch_id}"
            if not path_exists(spark, f"{snapshot}/_SUCCESS"):
                merged = read_latest(spark, result_path, batch.schema, keys, upto=batch_id)
                merged.write.mode("append").parquet(snapshot)
        if publish is not None:
            publish(spark, batch_id)

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_snapshot(spark: SparkSession, result_path: str, upto: int | None) -> int | None:
    """The newest complete snapshot id (at most ``upto``), or None."""
    folder = f"{result_path}/snapshots"
    ids = [int(name[len("upto="):]) for name in child_names(spark, folder)
           if name.startswith("upto=") and path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    ids = [i for i in ids if upto is None or i <= upto]
    return max(ids) if ids else None


def read_latest(spark: SparkSession, result_path: str, schema: T.StructType, keys: list[str],
                upto: int | None = None) -> DataFrame:
    """The current table of a ``start_update`` stream: each group's row from its latest batch.

    ``upto`` limits the merge to batches up to that id.
    """
    changes_path = f"{result_path}/changes"
    if not path_exists(spark, changes_path):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(
        changes_path)
    if upto is not None:
        changes = changes.filter(F.col("batch") <= upto)
    snapshot_id = _latest_snapshot(spark, result_path, upto)
    if snapshot_id is not None:
        snapshot = (spark.read.schema(schema).parquet(f"{result_path}/snapshots/upto={snapshot_id}")
                    .withColumn("batch", F.lit(snapshot_id).cast("bigint")))
        changes = snapshot.unionByName(changes.filter(F.col("batch") > snapshot_id))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*[F.col(f.name) if f.name in keys else F.col("v").getField(f.name).alias(f.name)
                           for f in schema.fields])


def start_append(rows: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Run a row-wise stream into a Parquet file sink, committing each batch exactly once."""
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", result_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_result(spark: SparkSession, result_path: str, schema: T.StructType) -> DataFrame:
    """The latest result table of a stream; empty with ``schema`` before the first batch."""
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(result_path)
