"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times
over. Its largest coordinate, with the sign, names the closest corner of a
cross-polytope; two such corners make a bucket. Each vector also enters the
buckets of its next best corners (multiprobe). Pairs that meet are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.session import checkpoint_root

#: Independent tables, and the buckets that a vector enters in each.
TABLES, PROBES = 6, 3
#: Vectors of a bucket compared in one task; larger buckets are split into blocks that meet in pairs.
BLOCK = 4096


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    rows, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x / np.sqrt(size)


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """The buckets (``TABLES`` by ``PROBES``) of each vector, the closest first."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    random, out = np.random.default_rng(11), []
    for table in range(TABLES):
        corners, scores = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], size))
            best = np.argsort(-np.abs(turned), axis=1)[:, :2] if size > 1 else np.zeros((len(turned), 2), int)
            value = np.take_along_axis(turned, best, axis=1)
            corners.append(2 * best + (value < 0))
            scores.append(np.abs(value))
        # The closest corner of both, then each second-best corner in turn.
        first, second = corners
        pairs = [(first[:, 0], second[:, 0]), (first[:, 1], second[:, 0]), (first[:, 0], second[:, 1])]
        out.append(np.stack([(table * 2 * size + a) * 2 * size + b for a, b in pairs[:PROBES]], axis=1))
    return np.stack(out, axis=1)


def _smallest_linked(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest place reachable from each of ``size`` places over links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_bucket(bucket: int, ids: np.ndarray, sides: np.ndarray, copies: np.ndarray, codes: np.ndarray,
                   vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a bucket: links found first in this bucket, and the smallest id linked to it here.

    A pair that shares several buckets counts in the first of them only.
    """
    order = np.argsort(ids)
    ids, sides, copies, codes, vectors = (x[order] for x in (ids, sides, copies, codes, vectors))
    links, left, right = np.zeros(len(ids), np.int64), [], []
    for start in range(0, len(ids), 256):
        a, b = np.nonzero(vectors[start : start + 256] @ vectors[start:].T >= threshold)
        a, b = a + start, b + start
        # Two blocks are compared with each other here, and each with itself elsewhere.
        right_pair = (b > a) & ((sides[a] != sides[b]) | (sides.min() == sides.max()))
        a, b = a[right_pair], b[right_pair]
        left.append(a)
        right.append(b)
        for k in range(0, len(a), 100_000):
            i, j = a[k : k + 100_000], b[k : k + 100_000]
            shared = (codes[i][:, :, None] == codes[j][:, None, :]).any(axis=2)
            new = np.where(shared, codes[i], np.iinfo(np.int64).max).min(axis=1) == bucket
            np.add.at(links, i[new], copies[j[new]])
            np.add.at(links, j[new], copies[i[new]])
    root = _smallest_linked(np.concatenate(left), np.concatenate(right), len(ids))
    back = np.argsort(order)
    return links[back], ids[root][back]


def near_vector_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` marks the vector
    with that id. Null, empty and zero vectors, those with null or non-finite
    components, and rows without an id are linked with nothing. Vectors of
    different lengths are never linked. Pairs whose hashes share no bucket are
    missed; equal vectors never are. A repeated row is another vector.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    equal = (rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("copies"))
             .checkpoint())

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.asarray(lists.value_lengths())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                own = np.asarray(part.column("embedding").flatten()).reshape(-1, size)
                own = own / np.abs(own).max(axis=1, keepdims=True)
                own = own / np.linalg.norm(own, axis=1, keepdims=True)
                codes = bucket_codes(own).reshape(len(own), -1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class"), part.column("copies"), pa.array(np.full(len(own), size)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * codes.shape[1], pa.int32()), pa.array(codes.reshape(-1))),
                     pa.array([v.tobytes() for v in own], pa.binary())], ["class", "copies", "size", "codes", "vector"])

    codes = equal.mapInArrow(hashed, "class bigint, copies bigint, size bigint, codes array<bigint>, vector binary")
    placed = codes.withColumn("bucket", F.explode(F.array_distinct("codes")))
    counts = (placed.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("size", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("_blocks")))
    placed = placed.join(counts, ["size", "bucket"]).withColumn("_own", F.pmod(F.xxhash64("class"), F.col("_blocks")))
    pairs = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "*", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        own = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(table), -1)
        codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        links, least = compare_bucket(column("bucket")[0], column("class"), column("_own"), column("copies"), codes, own, threshold)
        return pa.table({"a": column("class"), "b": least, "links": links})

    found = pairs.groupBy("size", "bucket", "_i", "_j").applyInArrow(compare, "a bigint, b bigint, links bigint").where("a != b or links > 0")
    found = found.groupBy("a", "b").agg(F.sum("links").alias("links")).checkpoint()
    groups = connected_components(found.select("a", "b"))
    totals = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (equal.join(totals, equal["class"] == totals["a"], "left").join(groups, F.col("class") == F.col("node"), "left")
               .select(F.col("embedding").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "class").alias("component_id")))
    linked = rows.withColumn("_usable", usable).join(classes, (F.col("embedding") == F.col("_same")) & F.col("_usable"), "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
