"""Runs of words that repeat with a period, such as a looping phrase or a stuck template, in whole texts.

A run is a longest stretch of words that repeats itself after ``period`` words.
Its first two periods start the same: the suffixes of the text that begin there
share all words up to the end of the run. So suffixes are united by decreasing
length of their common prefix (a Kruskal order over neighbours of the suffix
array), each class holding its positions in order. Two positions that become
neighbours in a class, no further apart than their common prefix, are the start
of a run or a later place in it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import join_words, sequence_hashes, split_words, window_hashes

#: Shortest run of words that counts.
MIN_LENGTH = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _repetitive_texts(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Which texts hold the same ``size`` words at two places; only those can have runs."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(bounds[1:], sizes))
    keys = window_hashes(hashes, size)[starts] ^ (text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    return np.unique(text[starts[order[1:][keys[order[1:]] == keys[order[:-1]]]]])


def _suffix_order(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places sorted by text and by the words from there to the end of the text (``ends``), by prefix doubling.

    ``words`` are numbers from 0 that differ between texts. A rank is the number
    of smaller suffixes, as far as compared; only suffixes that tie are compared on.
    """
    places = np.arange(len(words))
    rank = np.concatenate([[0], np.cumsum(np.bincount(words))])[words]
    step = 1
    while len(tied := np.flatnonzero(np.bincount(rank)[rank] > 1)):
        after = np.where(tied + step < ends[tied], rank[np.minimum(tied + step, len(rank) - 1)] + 1, 0)
        order = np.lexsort((after, rank[tied]))
        tied, after, old = tied[order], after[order], rank[tied[order]]
        new_group = np.diff(old, prepend=-1) != 0
        new_block = new_group | (np.diff(after, prepend=-1) != 0)
        first = lambda begins: np.maximum.accumulate(np.where(begins, places[: len(tied)], 0))
        rank[tied] = old + first(new_block) - first(new_group)
        step *= 2
    return np.argsort(rank)


def _common_prefixes(hashes: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words each pair of suffixes has in common."""
    shared = np.zeros(len(a), np.int64)
    room = np.minimum(ends[a] - a, ends[b] - b)
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        at = np.flatnonzero(shared + (1 << bit) <= room)
        i, j = a[at] + shared[at], b[at] + shared[at]
        same = sequence_hashes(hashes, i, i + (1 << bit)) == sequence_hashes(hashes, j, j + (1 << bit))
        shared[at[same]] += 1 << bit
    return shared


def _unite(order: np.ndarray, shared: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(place, distance, common prefix)`` of places that become neighbours in a class and are that close.

    ``shared[i]`` is the common prefix of the suffixes ``i`` and ``i + 1`` of
    ``order``. Classes are stretches of that order; each is found by its two ends.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    members = {i: [place] for i in np.union1d(edges, edges + 1).tolist() for place in (int(order[i]),)}
    first, last = {i: i for i in members}, {i: i for i in members}
    found = []
    for left_end, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        begin, end = first[left_end], last[left_end + 1]
        large, small = members.pop(begin), members.pop(left_end + 1)
        if len(large) < len(small):
            large, small = small, large
        before = -1
        for n, place in enumerate(small):
            at = bisect_left(large, place)
            if at and large[at - 1] != before and place - large[at - 1] <= common:
                found.append((large[at - 1], place - large[at - 1], common))
            if at < len(large) and large[at] - place <= common and (n + 1 == len(small) or small[n + 1] > large[at]):
                found.append((place, large[at] - place, common))
            large.insert(at, place)
            before = place
        members[begin], first[end], last[begin] = large, begin, end
    return found


def find_runs(hashes: np.ndarray, bounds: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """``(text, start, length, period)`` of every run, sorted, for texts with the words ``bounds[i]:bounds[i + 1]``.

    A run has at least two periods, so its first two share half of it or more.
    """
    least = max(1, -(-min_length // 2))
    texts = _repetitive_texts(hashes, bounds, least)
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    sizes = np.diff(bounds)[texts]
    edge = np.concatenate([[0], np.cumsum(sizes)])
    own = hashes[np.repeat(bounds[texts] - edge[:-1], sizes) + np.arange(edge[-1])]
    text, ends = np.repeat(np.arange(len(texts)), sizes), np.repeat(edge[1:], sizes)
    words = np.unique(own, return_inverse=True)[1]
    order = _suffix_order(np.unique(text * (words.max() + 1) + words, return_inverse=True)[1], ends)
    shared = np.zeros(len(order) - 1, np.int64)
    same_text = np.flatnonzero(text[order[:-1]] == text[order[1:]])
    shared[same_text] = _common_prefixes(own, ends, order[same_text], order[same_text + 1])
    place, period, common = np.array(_unite(order, shared, least), np.int64).reshape(-1, 3).T
    # Seeds inside a run begin later than it does: the word before them continues the period.
    before = np.maximum(place - 1, 0)
    starts = (place == edge[text[place]]) | (own[before] != own[before + period])
    keep = starts & (period + common >= min_length)
    place, period, common = place[keep], period[keep], common[keep]
    found = np.stack([texts[text[place]], place - edge[text[place]], period + common, period], axis=1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _kept_words(bounds: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which words stay when each run is cut to its first period."""
    cuts = np.zeros(bounds[-1] + 1, np.int64)
    start = bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(cuts, start + runs[:, 3], 1)
    np.add.at(cuts, start + runs[:, 2], -1)
    return np.cumsum(cuts)[:-1] == 0


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` for the whole ``text`` of every row.

    ``runs`` lists, by start and then period, every stretch of ``min_length``
    words or more that repeats with a smallest ``period``, at least twice, and
    that no neighbouring word extends. Words are runs of characters other than
    ASCII white space, numbered from 0. ``collapsed`` is the text, one space
    between words, without the words that lie beyond the first period of a run.
    Null and blank texts have no runs and an empty ``collapsed``; every row,
    repeated ones too, comes back once. Columns of these two names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    schema = docs.select("*", F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    names = schema.names

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                found = find_runs(words.hashes, words.bounds, min_length)
                items = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
                offsets = np.searchsorted(found[:, 0], np.arange(len(words) + 1))
                runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
                part = batch.slice(words.first, len(words))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, runs, join_words(words, _kept_words(words.bounds, found))], names)

    return docs.mapInArrow(collapse, schema)
