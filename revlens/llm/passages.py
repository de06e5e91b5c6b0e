"""Removal of passages that occur more than once in a text collection.

Every run of ``window`` words is an edge of a de Bruijn graph. Texts are walked
in stretches of consecutive edges that share an anchor (the smallest short word
sequence inside them), so equal edges always meet under the same anchor, and a
stretch travels as one row instead of one row per edge:

1. Equal stretches are counted. A stretch seen twice is a repeated path without
   branches, and all of its edges are repeated.
2. Where different stretches share an anchor, paths branch. Their source
   coordinates lead back to the texts, and their edges are compared one by one.
3. Repeated edges, as places in the texts, cover the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.frames import set_aside
from revlens.llm.words import Words, sequence_hashes, join_words, split_words, window_hashes
from revlens.session import checkpoint_root


def _leftmost_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The place of the smallest value in each run of ``size``, the leftmost if several are equal."""
    best, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        width += step
    return best


def _stretches(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, path hash, text, first edge and number of edges of each stretch of a chunk."""
    anchor_size = max(1, window // 4)
    owner = words.text_of()
    if len(owner) < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    anchors = window_hashes(words.hashes, anchor_size)
    place = _leftmost_minimum(anchors, window - anchor_size + 1)
    inside = np.flatnonzero(owner[: len(place)] == owner[window - 1 :])
    place = place[inside]
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
    sizes = np.diff(first, append=len(inside))
    starts = inside[first]
    paths = sequence_hashes(words.hashes, starts, starts + sizes + window - 1)
    return anchors[place[first]], paths, owner[starts], starts - words.bounds[owner[starts]], sizes


def _edges(docs: DataFrame, window: int, distinct: bool) -> DataFrame:
    """The stretches of all texts: ``anchor, path, doc, start, size, seen``.

    With ``distinct``, equal stretches of one chunk come once with their number,
    so a passage shared by very many texts does not fill one partition.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy(zero_copy_only=False)
            for words in split_words(batch.column("text")):
                anchor, path, text, start, size = _stretches(words, window)
                seen = np.ones(len(path), np.int32)
                if distinct:
                    _, at, counts = np.unique(path, return_index=True, return_counts=True)
                    anchor, path, text, start, size, seen = anchor[at], path[at], text[at], start[at], size[at], counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)), pa.array(keys[words.first + text]),
                     pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(seen.astype(np.int32))],
                    ["anchor", "path", "doc", "start", "size", "seen"])

    return docs.select("doc", "text").mapInArrow(
        walk, "anchor bigint, path bigint, doc bigint, start int, size int, seen int")


def _compare_branches(docs: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """``doc, start, size`` (one edge each) of edges on branching paths that occur on another path as well."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                for i in range(len(words)):
                    edges = window_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], window).view(np.int64)
                    row = words.first + i
                    found = batch.column("found")[row].as_py()
                    starts = np.concatenate([np.arange(x["start"], x["start"] + x["size"]) for x in found])
                    sizes = [x["size"] for x in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([x["anchor"] for x in found], sizes)), pa.array(edges[starts]),
                         pa.array(np.full(len(starts), batch.column("doc")[row].as_py())),
                         pa.array(starts.astype(np.int32)), pa.array(np.repeat([x["seen"] for x in found], sizes))],
                        ["anchor", "edge", "doc", "start", "seen"])

    wanted = branches.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "size", "seen")).alias("found"))
    # Equal texts have one key; one of them is enough.
    texts = (docs.select("doc", "text").join(wanted, "doc").groupBy("doc")
             .agg(F.first("text").alias("text"), F.first("found").alias("found")))
    edges = texts.mapInArrow(unfold, "anchor bigint, edge bigint, doc bigint, start int, seen bigint")
    repeated = edges.groupBy("anchor", "edge").agg(F.sum("seen").alias("n")).where("n > 1").drop("n")
    return edges.where("seen = 1").join(repeated, ["anchor", "edge"]).select("doc", "start", F.lit(1).alias("size"))


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``doc, spans``: where repeated edges start, for each text key ``doc`` (equal texts share one)."""
    checkpoint_root(docs.sparkSession)
    coordinate = F.struct("doc", "start", "size")
    paths = (_edges(docs, window, True).groupBy("anchor", "path")
             .agg(F.sum("seen").alias("seen"), F.min(coordinate).alias("at")))
    branching = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths"), F.sum("seen").alias("all"))
    shared = (paths.join(branching.where("all > 1").drop("all"), "anchor")
              .select("anchor", "path", "seen", "at.*", "paths").checkpoint())
    straight = (_edges(docs, window, False).join(shared.where("seen > 1").select("anchor", "path"), ["anchor", "path"])
                .select("doc", "start", "size"))
    # Only a path seen once has edges to settle; the others stand beside it for comparison.
    open_anchors = shared.where("seen = 1 and paths > 1").select("anchor").distinct()
    branches = _compare_branches(docs, shared.join(open_anchors, "anchor", "left_semi"), window)
    return straight.unionByName(branches).groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_words`` (the words left, joined by one space).

    A word is a run of characters other than space and U+0009 to U+000D. It is
    removed if it lies in a run of ``window`` consecutive words whose exact
    sequence also starts anywhere else in the collection, the same text
    included. All runs are judged on the input: a passage that occurs twice goes
    in both places. Null, blank and shorter texts lose nothing. Texts are told
    apart by a 64-bit hash, so rows may repeat or lack an id. Columns of these
    names are replaced, all others come back unchanged.
    """
    docs, bring_back = set_aside(docs, "text")
    keyed = docs.withColumn("_doc", F.xxhash64("text"))
    spans = repeated_spans(keyed.select(F.col("_doc").alias("doc"), "text").where("text is not null"), window)
    joined = keyed.join(spans.withColumnRenamed("doc", "_doc").withColumnRenamed("spans", "_spans"), "_doc", "left")

    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                part = batch.slice(words.first, len(words))
                lists = part.column("_spans")
                change = np.zeros(len(words.starts) + window, np.int64)
                ends = np.asarray(lists.value_lengths().fill_null(0))
                flat = lists.flatten()
                if len(flat):
                    starts = np.repeat(words.bounds[:-1], ends) + np.asarray(flat.field("start"))
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + np.asarray(flat.field("size")) + window - 1, -1)
                keep = np.cumsum(change)[: len(words.starts)] == 0
                gone = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.bounds])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in columns), pa.array(np.diff(words.bounds)), pa.array(gone), join_words(words, keep)],
                    [*columns, "n_words", "n_removed", "kept_words"])

    schema = docs.select("*", F.lit(None).cast("bigint").alias("n_words"), F.lit(None).cast("bigint").alias("n_removed"),
                         F.lit("").alias("kept_words")).schema
    return bring_back(joined.select(*columns, "_spans").mapInArrow(cut, schema), ["n_words", "n_removed", "kept_words"])
