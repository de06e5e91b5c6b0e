"""Upkeep of the stored tables: one clean row per business, and members' deletion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.parsing import friend_ids


def clean_businesses(business: DataFrame) -> DataFrame:
    """One row per ``business_id``, with one spelling per ``city``; other columns unchanged.

    Cities are the same if they are equal in lower case, without white space at
    the ends. The spelling that most businesses use wins, ties go to the first in
    code-point order. Blank cities become null.
    """
    city = F.nullif(F.btrim("city", F.lit(" \t\r\n")), F.lit(""))
    one = business.dropDuplicates(["business_id"]).withColumn("city", city)
    # Counted per spelling first, so that a city with very many businesses is one small row per task.
    spellings = one.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("uses"))
    chosen = (spellings.groupBy(F.lower("city").alias("place"))
              .agg(F.min_by("city", F.struct(-F.col("uses"), "city")).alias("spelling")))
    found = one.join(chosen, F.lower(one["city"]) == chosen["place"], "left")
    return found.select(*[chosen["spelling"].alias(c) if c == "city" else one[c] for c in business.columns])


def erase_reviews(review: DataFrame, requested: DataFrame) -> DataFrame:
    """``review`` without the rows of the members in ``requested`` (``user_id``)."""
    return review.join(requested.select("user_id").distinct(), "user_id", "left_anti").select(*review.columns)


def erase_members(reviewer: DataFrame, requested: DataFrame) -> DataFrame:
    """``reviewer`` without the members in ``requested`` (``user_id``), nor their ids in the friend lists of others.

    ``changed`` tells whether a list lost an id. Such a list keeps its other ids in
    order, and becomes the literal ``None`` without any; other lists stay as stored.
    """
    gone = requested.select("user_id").distinct()
    stay = reviewer.join(gone, "user_id", "left_anti")
    listed = stay.select("user_id", F.explode(F.array_distinct(friend_ids("friends"))).alias("friend_id"))
    lost = (listed.join(gone.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
            .groupBy("user_id").agg(F.collect_set("friend_id").alias("lost")))
    left = F.filter(friend_ids("friends"), lambda f: ~F.array_contains(F.coalesce("lost", F.array()), f))
    changed = F.coalesce(F.size(left) < F.size(friend_ids("friends")), F.lit(False))
    friends = F.when(changed, F.coalesce(F.nullif(F.array_join(left, ", "), F.lit("")), F.lit("None"))).otherwise(F.col("friends"))
    return stay.join(lost, "user_id", "left").select(
        *[friends.alias(c) if c == "friends" else F.col(c) for c in reviewer.columns], changed.alias("changed"))
