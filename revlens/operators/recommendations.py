"""Businesses to suggest: to members, from their friends' taste or the rating model, and next to a business."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import POSITIVE_ABOVE
from revlens.operators import group_taste
from revlens.operators.parsing import reviewer_profile
from revlens.operators.ratings import RatingModel

#: Members and businesses whose factors meet in one task; members taken at once there, and scores held at once.
MEMBER_BLOCK, BUSINESS_BLOCK, MEMBERS_AT_ONCE, SCORES_AT_ONCE = 50_000, 50_000, 200, 1_000_000


def ranked(rows: DataFrame, owner: str | list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``owner``, with their ``rank`` from 1.

    Spark keeps only ``k`` rows an owner in each task before the shuffle, so an
    owner with very many rows never meets them in one place.
    """
    place = F.row_number().over(Window.partitionBy(owner).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def likes(review: DataFrame) -> DataFrame:
    """``user_id, business_id``, once each, of members who rated a business above three stars at least once."""
    liked = (F.col("stars") > POSITIVE_ABOVE) & F.col("business_id").isNotNull() & F.col("user_id").isNotNull()
    return review.where(liked).select("user_id", "business_id").distinct()


def friend_links(reviewer: DataFrame) -> DataFrame:
    """``user_id, friend_id``, once each, without links to oneself. Unknown friends stay."""
    links = reviewer_profile(reviewer).select("user_id", F.explode(F.array_distinct("friend_ids")).alias("friend_id"))
    return links.where("user_id != friend_id").distinct()


def friend_recommendations(reviewer: DataFrame, review: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, business_id, friends``: the ``k`` businesses that most friends of a member like.

    Businesses that the member has reviewed are left out; ties go to the smaller
    id. Friends' likes are counted by ``group_taste.favourites``, which never
    stores a row for each member and business.
    """
    taste = group_taste.Likes.of(likes(review))
    friends = friend_links(reviewer).join(taste.members.withColumnRenamed("user_id", "friend_id"), "friend_id")
    seen = review.where("user_id is not null").select("user_id", "business_id").join(taste.businesses, "business_id")
    none = F.lit(None).cast("int")
    groups = (friends.select(F.col("user_id").alias("owner"), "member", none.alias("business"))
              .unionByName(seen.select(F.col("user_id").alias("owner"), none.alias("member"), "business"))
              .groupBy("owner").agg(F.collect_list("member").alias("members"), F.collect_set("business").alias("left_out"))
              .where(F.size("members") > 0))
    found = (group_taste.favourites(groups, taste, k).join(taste.businesses, "business")
             .select(F.col("owner").alias("user_id"), "business_id", F.col("common").alias("friends")))
    return ranked(found, "user_id", [F.desc("friends"), F.asc("business_id")], k).select("user_id", "rank", "business_id", "friends")


def similar_businesses(review: DataFrame, k: int = 10, part_size: int = group_taste.LIKES_IN_A_BLOCK) -> DataFrame:
    """``business_id, rank, similar_id, common, similarity``: the ``k`` businesses liked by the most similar members.

    ``common`` members like both; ``similarity`` is their number over the geometric
    mean of both businesses' numbers of likes, to six decimals. Ties go to more
    common members, then to the smaller id. Likes meet in blocks of about
    ``part_size``, and each meeting gives at most ``k`` rows a business, so pairs
    of businesses are never stored.
    """
    taste = group_taste.Likes.of(likes(review))
    groups = (taste.rows.groupBy("business").agg(F.collect_list("member").alias("members"))
              .join(taste.businesses, "business")
              .select(F.col("business_id").alias("owner"), "members", F.array("business").alias("left_out")))
    found = (group_taste.favourites(groups, taste, k, by_similarity=True, part_size=part_size).join(taste.businesses, "business")
             .select(F.col("owner").alias("business_id"), F.col("business_id").alias("similar_id"), "common", F.col("score").alias("similarity")))
    order = [F.desc("similarity"), F.desc("common"), F.asc("similar_id")]
    return ranked(found, "business_id", order, k).select("business_id", "rank", "similar_id", "common", "similarity")


def best_unrated(users: np.ndarray, items: np.ndarray, rated: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(user, item, score)`` of each user's ``k`` best items by dot product, without the rated ones.

    Ties go to the item that comes first. Memory doesn't grow with users times items.
    """
    step = max(1, SCORES_AT_ONCE // len(items))
    parts = [_best_at_once(users[i : i + step], items, rated[i : i + step], k) for i in range(0, len(users), step)]
    user = np.concatenate([i * step + part[0] for i, part in enumerate(parts)])
    return user, np.concatenate([part[1] for part in parts]), np.concatenate([part[2] for part in parts])


def _best_at_once(users: np.ndarray, items: np.ndarray, rated: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = users @ items.T
    scores[np.repeat(np.arange(len(users)), [len(r) for r in rated]), np.concatenate(rated).astype(int)] = -np.inf
    k = min(k, len(items))
    least = np.partition(scores, len(items) - k, axis=1)[:, len(items) - k]
    user, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    score = scores[user, item]
    order = np.lexsort((item, -score, user))
    user, item, score = user[order], item[order], score[order]
    place = np.arange(len(user)) - np.searchsorted(user, user)
    return user[place < k], item[place < k], score[place < k]


def recommend_unrated(model: RatingModel, rated: DataFrame, k: int = 10, member_block: int = MEMBER_BLOCK,
                      business_block: int = BUSINESS_BLOCK) -> DataFrame:
    """``user_id, rank, business_id, prediction``: the ``k`` highest predictions for businesses a member hasn't rated.

    Factors meet in blocks of members and businesses. Each meeting gives at most
    ``k`` rows a member, so the product of all members and businesses is never
    stored. Ties go to the smaller ``business_id``.
    """
    members = model.user_index.join(model.als.userFactors.withColumnRenamed("id", "idx"), "idx")
    businesses = model.business_index.join(model.als.itemFactors.withColumnRenamed("id", "idx"), "idx")
    block = lambda size: F.floor(F.col("idx") / size).cast("int")
    business_blocks = -(-model.business_index.count() // business_block)
    member_blocks = -(-model.user_index.count() // member_block)
    # What a member has rated, by block of businesses: at most one number per business of the block.
    own = rated.select("user_id", "business_id").distinct().join(
        businesses.select(F.col("id").alias("business_id"), block(business_block).alias("b"), "idx"), "business_id")
    own = own.groupBy("user_id", "b").agg(F.collect_list("idx").alias("rated"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    left = (members.select(F.col("id").alias("user_id"), block(member_block).alias("m"), "features", every(business_blocks).alias("b"))
            .join(own, ["user_id", "b"], "left"))
    right = businesses.select(F.col("id").alias("business_id"), "idx", "features", block(business_block).alias("b"),
                              every(member_blocks).alias("m"))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.float64).reshape(len(table), -1)

    def meet(users: pa.Table, items: pa.Table) -> pa.Table:
        found = {"user_id": [], "business_id": [], "prediction": []}
        if len(users) and len(items):
            items = items.sort_by("business_id")
            places, numbers = np.argsort(items.column("idx").to_numpy()), np.sort(items.column("idx").to_numpy())
            factors, vectors = matrix(users), matrix(items)
            for start in range(0, len(users), MEMBERS_AT_ONCE):
                part = users.slice(start, MEMBERS_AT_ONCE)
                known = [places[np.searchsorted(numbers, r or [])] for r in part.column("rated").to_pylist()]
                user, item, score = best_unrated(factors[start : start + len(part)], vectors, known, k)
                found["user_id"].append(part.column("user_id").take(pa.array(user)))
                found["business_id"].append(items.column("business_id").take(pa.array(item)))
                found["prediction"].append(pa.chunked_array([pa.array(score)]))
        return pa.table({name: pa.chunked_array([c for x in parts for c in x.chunks], kind) for (name, parts), kind in
                         zip(found.items(), (pa.string(), pa.string(), pa.float64()), strict=True)})

    best = left.groupBy("m", "b").cogroup(right.groupBy("m", "b")).applyInArrow(
        meet, "user_id string, business_id string, prediction double")
    return ranked(best, "user_id", [F.desc("prediction"), F.asc("business_id")], k).select("user_id", "rank", "business_id", "prediction")
