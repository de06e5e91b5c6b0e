"""Near-duplicate documents by SuperMinHash signatures, banding, exact comparison and grouping.

Texts with equal shingle sets are one class from the start. Each class gets a
signature in which one shingle enters the registers in a random order with
ranks that grow along it, so every register is filled after a few rounds even
for short texts, and rounds stop once all are. Classes that agree in a band of
registers meet in a bucket, where whole signatures are compared: texts that only
share boilerplate part again there. Those with similar signatures are gathered
into clusters, and inside a cluster the full sets are compared, so a pair need
not share a band itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.frames import set_aside
from revlens.llm.words import Words, mix, split_words, window_hashes
from revlens.session import checkpoint_root

#: Words per shingle.
SHINGLE = 5
#: Registers of a signature, a power of two; the bands use the first ones.
REGISTERS = 128
BANDS, BAND_ROWS = 25, 5
#: Registers may agree in this much less than the threshold; a linked pair falls below with a chance of about 1e-8.
SLACK = 0.2
#: Signatures of a bucket compared in one task; larger buckets are split into blocks that meet in pairs.
BLOCK_SIGNATURES = 4096
#: Shingles compared in one task; larger clusters are split into blocks that meet in pairs.
BLOCK_SHINGLES = 2_000_000
_HASH_BITS = 48


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts of a chunk, text after text, and their bounds.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    sizes = np.diff(words.bounds)
    owner = words.text_of()
    full = window_hashes(words.hashes, SHINGLE)
    inside = owner[: len(full)] == owner[len(owner) - len(full) :]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = [window_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], int(sizes[i]))[0] for i in short]
    texts = np.concatenate([owner[: len(full)][inside], short]).astype(np.uint64)
    hashes = np.concatenate([full[inside], np.array(whole, np.uint64)]) >> np.uint64(64 - _HASH_BITS)
    keys = np.unique((texts << np.uint64(_HASH_BITS)) | hashes)
    bounds = np.searchsorted(keys, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64(2**_HASH_BITS - 1), bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set; all sets must have a shingle.

    In round j, a shingle offers the rank j plus a fraction of its own to the
    next register on its way through all of them. A register keeps its lowest
    rank, so later rounds only matter to sets with empty registers.
    """
    sets = len(bounds) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(sets * REGISTERS, empty)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    way = mix(shingles)
    first, step = way % np.uint64(REGISTERS), (way >> np.uint64(32)) | np.uint64(1)
    for j in range(REGISTERS):
        number = np.uint64(j)
        ranks = (number << np.uint64(56)) | (mix(shingles + np.uint64(j * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(8))
        np.minimum.at(out, owner * REGISTERS + ((first + number * step) % np.uint64(REGISTERS)).astype(np.int64), ranks)
        open_ = (out.reshape(sets, REGISTERS) == empty).any(axis=1)[owner]
        if not open_.any():
            break
        if not open_.all():
            owner, shingles, first, step = owner[open_], shingles[open_], first[open_], step[open_]
    return out.reshape(sets, REGISTERS)


def _bands(found: np.ndarray) -> np.ndarray:
    rows = found[:, : BANDS * BAND_ROWS].reshape(len(found), BANDS, BAND_ROWS)
    odd = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(rows) * odd).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _describe(docs: DataFrame, with_sets: bool) -> DataFrame:
    """Per row: its columns but the text, ``n_shingles``, two fingerprints of the set, and the set or bands and signature.

    The stored ``signature`` has one byte of each register.
    """
    names = [n for n in docs.columns if n != "text"]
    last = "shingles" if with_sets else "bands"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), fold_case=True):
                shingles, bounds = _shingle_sets(words)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                prints = np.zeros((2, len(words)), np.uint64)
                if len(some):
                    for k in range(2):
                        prints[k, some] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), bounds[:-1][some])
                if with_sets:
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
                else:
                    filled = np.concatenate([bounds[:-1][some], bounds[-1:]])
                    registers = signatures(shingles, filled) if len(some) else np.zeros((0, REGISTERS), np.uint64)
                    ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_bands(registers).reshape(-1)))
                    short = pa.BinaryArray.from_buffers(pa.binary(), len(words), [
                        None, pa.py_buffer((ends // BANDS * REGISTERS).astype(np.int32).tobytes()),
                        pa.py_buffer(mix(registers).astype(np.uint8).tobytes())])
                part = batch.slice(words.first, len(words))
                found = pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pa.array(sizes.astype(np.int64)), *map(pa.array, prints.view(np.int64)), lists,
                     *([] if with_sets else [short])],
                    [*names, "n_shingles", "print_a", "print_b", last, *([] if with_sets else ["signature"])])
                if with_sets:  # one set is enough for many rows with the same id and text
                    ids = part.column("doc_id").to_numpy().view(np.uint64)
                    found = found.take(pa.array(np.unique(mix(ids) + prints[0], return_index=True)[1]))
                yield found

    schema = docs.drop("text").select("*", *[F.lit(None).cast("bigint").alias(n) for n in ("n_shingles", "print_a", "print_b")],
                                      F.lit(None).cast("array<bigint>").alias(last),
                                      *([] if with_sets else [F.lit(None).cast("binary").alias("signature")])).schema
    return docs.mapInArrow(describe, schema)


def link_sets(ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets with at least ``percent`` of their union in common.

    Sets are visited along their links: each one reached is compared with those not yet
    reached, so a group of many copies needs few comparisons.
    """
    codes = np.unique(shingles, return_inverse=True)[1]
    sizes = np.diff(bounds)
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    waiting = np.argsort(sizes, kind="stable")
    flat = np.concatenate([codes[bounds[i] : bounds[i + 1]] for i in waiting]) if len(waiting) else codes
    a, b, queue = [], [], []
    while len(waiting):
        if not queue:
            queue.append(int(waiting[0]))
            flat, waiting = flat[sizes[waiting[0]] :], waiting[1:]
        at = queue.pop()
        # Sets in order of size: only those of similar size can be close enough.
        low, high = np.searchsorted(sizes[waiting] * 100, [sizes[at] * percent, sizes[at] * 10000 // percent + 1])
        if low == high:
            continue
        starts = np.concatenate([[0], np.cumsum(sizes[waiting])])
        own = codes[bounds[at] : bounds[at + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[flat[starts[low] : starts[high]]].astype(np.int64), starts[low:high] - starts[low])
        marked[own] = False
        near = np.zeros(len(waiting), bool)
        near[low:high] = 100 * common >= percent * (sizes[at] + sizes[waiting[low:high]] - common)
        if near.any():
            a += [ids[at]] * int(near.sum())
            b += ids[waiting[near]].tolist()
            queue += waiting[near].tolist()
            flat, waiting = flat[np.repeat(~near, sizes[waiting])], waiting[~near]
    return np.array(a, np.int64), np.array(b, np.int64)


def link_signatures(ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all signatures of a bucket (``bounds[i]:bounds[i + 1]``) with ``least`` equal registers or more."""
    starts, sizes = bounds[:-1], np.diff(bounds)
    pairs = starts[sizes == 2]
    near = pairs[(rows[pairs] == rows[pairs + 1]).sum(axis=1) >= least]
    a, b = [near], [near + 1]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        waiting, queue = np.arange(start, start + size), []
        while len(waiting):
            if not queue:
                queue.append(waiting[0])
                waiting = waiting[1:]
            at = queue.pop()
            near = (rows[waiting] == rows[at]).sum(axis=1) >= least
            found, waiting = waiting[near], waiting[~near]
            a.append(np.full(len(found), at))
            b.append(found)
            queue += found.tolist()
    return ids[np.concatenate(a)], ids[np.concatenate(b)]


def _meeting(rows: DataFrame, blocks: str) -> DataFrame:
    """``rows`` once for each pair of blocks (``_i``, ``_j``) that they take part in."""
    own = F.pmod(F.xxhash64("class"), F.col(blocks))
    return (rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
            .withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")}))


def _likely_links(classes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect the classes which share a bucket and have similar signatures."""
    buckets = classes.select("class", F.explode("bands").alias("band"))
    shared = (buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("band", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("_blocks")))
    place = ["band", "_i", "_j"]
    placed = _meeting(buckets.join(shared, "band").join(classes.select("class", "signature"), "class"), "_blocks").select(
        *place, "class", "signature").repartition(*place).sortWithinPartitions(*place)
    least = (percent / 100 - SLACK) * REGISTERS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
            keys = np.stack([table.column(n).to_numpy() for n in place])
            bounds = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [len(table)]])
            if not last:
                bounds = bounds[:-1]  # the last bucket may go on in the next batch
            rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, REGISTERS)
            a, b = link_signatures(table.column("class").to_numpy(), rows, bounds, least)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]), table.slice(bounds[-1])

        for batch in batches:
            held.append(batch)
            if batch.num_rows and sum(b.num_rows for b in held) >= 2 * BLOCK_SIGNATURES:
                found, rest = linked(pa.Table.from_batches(held), False)
                held = rest.to_batches()
                yield found
        if sum(b.num_rows for b in held):
            yield linked(pa.Table.from_batches(held), True)[0]

    return placed.mapInArrow(compare, "a bigint, b bigint")


def _confirmed_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between classes of one cluster, confirmed on their full shingle sets."""
    members = classes.join(clusters, classes["class"] == clusters["node"]).select(
        F.col("class").alias("doc_id"), "component", F.col("n_shingles").alias("_n"), F.col("print_a").alias("_a"), F.col("print_b").alias("_b"))
    blocks = (members.groupBy("component").agg(F.sum("_n").alias("all"))
              .select("component", F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int").alias("_blocks")))
    members = members.join(blocks, "component")
    sets = _describe(docs.select("doc_id", "text").join(members, "doc_id"), True).where(
        "n_shingles = _n and print_a = _a and print_b = _b")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    pairs = (sets.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("component", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "doc_id", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)  # a repeated row is one set
        lists = lists.take(pa.array(first))
        bounds = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
        a, b = link_sets(ids, np.asarray(lists.flatten()), bounds, percent)
        return pa.table({"a": a, "b": b})

    return pairs.groupBy("component", "_i", "_j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A document's set holds its distinct sequences of five words (A-Z lower-cased; fewer
    words count as one sequence). Documents are linked if the sets have at least
    ``percent`` of their union in common; ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the document with that id. Null and
    blank texts, and rows without an id, are linked with nothing and kept. Rows
    that repeat an id with an equal text share their answer. ``text_key`` is a
    hash of the text for joining back.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    described = _describe(texts.withColumn("text_key", F.xxhash64("text")), False).checkpoint()
    key = ["n_shingles", "print_a", "print_b"]
    classes = (described.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
               .agg(F.min("doc_id").alias("class"), F.min_by(F.struct("bands", "signature"), "doc_id").alias("_first"))
               .select(*key, "class", "_first.*")).checkpoint()
    clusters = connected_components(_likely_links(classes, percent))
    classes = classes.drop("bands", "signature")
    links = _confirmed_links(texts, classes, clusters, percent)
    groups = connected_components(links)
    named = (classes.join(groups, classes["class"] == groups["node"], "left")
             .select(*key, F.coalesce("component", "class").alias("_component")))
    linked = described.drop("bands", "signature").join(named, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return linked.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: exactly one row of each group stays, the one with the smallest id.

    Rows without an id and repeated rows belong to the groups too; a row without an
    id stays only if no other in its group has one. Null and blank texts are no
    copies of each other, but a repeated row stays once. All columns come back unchanged.
    """
    docs, bring_back = set_aside(docs, "doc_id", "text")
    key = F.xxhash64("text")
    # Texts go by their hash here, as an id can be missing or stand for several texts.
    groups = (near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), percent)
              .select(F.col("text_key").alias("_key"), F.col("component_id").alias("_group"), (F.col("n_shingles") == 0).alias("_blank"))
              .distinct())
    rows = docs.groupBy(key.alias("_key"), F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_copies"))
    # Stored, as both halves of the answer need it: one short row for each text that stays.
    stay = (rows.join(groups, "_key").groupBy("_group", F.when(F.col("_blank"), F.struct("_id")).alias("_own"))
            .agg(F.min(F.struct(F.col("_id").isNull().alias("_none"), "_id", "_key", "_copies")).alias("_first"))
            .select("_first._id", "_first._key", "_first._copies")).checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_key"))
    single = docs.join(stay.where("_copies = 1"), same, "left_semi")
    repeated = docs.join(stay.where("_copies > 1"), same).dropDuplicates(["_id", "_key"]).select(*docs.columns)
    return bring_back(single.unionByName(repeated))
