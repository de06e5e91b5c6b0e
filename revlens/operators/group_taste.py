"""What groups of members like: the friends of a member, or the fans of a business.

A row for each group and each business that somebody in it likes grows with the
square of very active members. So likes and groups meet in blocks instead: a task
counts for its groups and businesses, and hands on only the best of each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ordering import global_positions

#: Likes, or places in groups, that one block holds; and likes counted at once there.
LIKES_IN_A_BLOCK, LIKES_AT_ONCE = 5_000_000, 1_000_000


@dataclass
class Likes:
    """Likes with ids as numbers: ``rows`` has ``member, business``, the others give the ids. Numbers follow the ids' order."""

    members: DataFrame
    businesses: DataFrame
    rows: DataFrame

    @staticmethod
    def of(liked: DataFrame) -> Likes:
        """``liked`` has ``user_id, business_id``, each pair once."""
        def numbered(column: str, name: str) -> DataFrame:
            found = global_positions(liked.select(column).distinct(), [F.asc(column)], name)
            return found.select(column, F.col(name).cast("int").alias(name))

        members, businesses = numbered("user_id", "member"), numbered("business_id", "business")
        rows = liked.join(members, "user_id").join(businesses, "business_id").select("member", "business")
        return Likes(members, businesses, rows.checkpoint())


def rounded(values: np.ndarray) -> np.ndarray:
    """Six decimals, halves up by the shortest decimal form of each value, as Spark rounds."""
    scaled = values * 1e6
    places = np.floor(scaled + 0.5)
    close = np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6)
    exact, of = np.unique(values[close], return_inverse=True)
    places[close] = np.array([int(Decimal(repr(v)).scaleb(6).to_integral_value(ROUND_HALF_UP)) for v in exact.tolist()], float)[of]
    return places / 1e6


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts (and the last one ends), and all entries."""
    lists = column.combine_chunks()
    return np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))), lists.flatten().to_numpy(zero_copy_only=False)


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``size`` of them, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def best_of_groups(groups: pa.Table, likes: pa.Table, k: int, by_similarity: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """``group, business, common, score`` of the ``k`` best businesses of each group, some groups at a time."""
    likes = likes.sort_by("member")
    known = likes.column("member").to_numpy()
    begins, liked = _lists(likes.column("businesses"))
    fans, width = np.bincount(liked), int(liked.max()) + 1
    bounds, members = _lists(groups.column("members"))
    out_bounds, left_out = _lists(groups.column("left_out"))
    place = np.minimum(np.searchsorted(known, members), len(known) - 1)
    sizes = np.where(known[place] == members, np.diff(begins)[place], 0)
    before = np.append(0, np.cumsum(sizes))[bounds]
    firsts = np.unique(before[:-1] // LIKES_AT_ONCE, return_index=True)[1]
    for first, last in zip(firsts, np.append(firsts[1:], len(groups)), strict=True):
        part = slice(bounds[first], bounds[last])
        found = liked[_places(begins[place[part]], sizes[part])]
        pairs, common = np.unique(np.repeat(np.arange(last - first), np.diff(before[first : last + 1])) * width + found, return_counts=True)
        gone = left_out[out_bounds[first] : out_bounds[last]]
        gone = (np.repeat(np.arange(last - first), np.diff(out_bounds[first : last + 1])) * width + gone)[gone < width]
        keep = np.ones(len(pairs), bool)
        at = np.searchsorted(pairs, gone)
        keep[at[np.append(pairs, -1)[at] == gone]] = False
        pairs, common = pairs[keep], common[keep]
        group, business = np.divmod(pairs, width)
        score = common.astype(float)
        if by_similarity:
            score = rounded(common / np.sqrt((np.diff(bounds)[first + group] * fans[business]).astype(float)))
        order = np.lexsort((-common, -score, group) if by_similarity else (-common, group))
        order = order[np.arange(len(group)) - np.searchsorted(group, group) < k]
        yield first + group[order], business[order], common[order], score[order]


def favourites(groups: DataFrame, likes: Likes, k: int, by_similarity: bool = False, part_size: int = LIKES_IN_A_BLOCK) -> DataFrame:
    """``owner, business, common, score``: at least the ``k`` businesses that most members of each group like.

    ``groups`` has ``owner``, its ``members`` and the businesses ``left_out``, as
    numbers. ``common`` members of the group like the business. ``score`` is the
    same, or ``by_similarity`` that number over the geometric mean of the group's
    size and the business's number of likes, to six decimals. Ties go to more
    common members, then to the smaller number. Each block of businesses gives its
    own ``k`` best, so the caller ranks them once more.
    """
    groups = groups.checkpoint()
    blocks = lambda held, most: min(-(-(held or 0) // part_size), most or 0)
    # More groups or businesses than blocks, and enough blocks of groups for all tasks.
    group_blocks = max(2 * groups.sparkSession.sparkContext.defaultParallelism,
                       blocks(*groups.agg(F.sum(F.size("members")), F.count(F.lit(1))).first()))
    business_blocks = max(1, blocks(*likes.rows.agg(F.count(F.lit(1)), F.ceil(F.max("business") / k)).first()))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = groups.select("*", F.pmod(F.hash("owner"), F.lit(group_blocks)).alias("g")).select("*", every(business_blocks).alias("b"))
    right = (likes.rows.groupBy("member", F.pmod("business", F.lit(business_blocks)).alias("b"))
             .agg(F.collect_list("business").alias("businesses")).select("*", every(group_blocks).alias("g")))

    def meet(groups: pa.Table, likes: pa.Table) -> pa.Table:
        parts = list(best_of_groups(groups, likes, k, by_similarity)) if len(groups) and len(likes) else []
        group, business, common, score = (np.concatenate(c) for c in zip(*parts)) if parts else [np.zeros(0, int)] * 4
        return pa.table({"owner": groups.column("owner").take(pa.array(group)), "business": pa.array(business.astype(np.int32)),
                         "common": pa.array(common), "score": pa.array(score.astype(float))})

    return left.groupBy("g", "b").cogroup(right.groupBy("g", "b")).applyInArrow(
        meet, "owner string, business int, common bigint, score double")
