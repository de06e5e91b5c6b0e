"""Members' influence in the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ordering import global_positions
from revlens.operators.recommendations import friend_links

#: Share of a member's influence that comes from those who list them; the rest is equal for all.
DAMPING = 0.85


def member_influence(reviewer: DataFrame, tolerance: float = 2e-5, max_rounds: int = 200) -> DataFrame:
    """``user_id, listed_by, influence``: how many members list a member, and the member's PageRank (1 on average).

    A member links to each known member in their friend list but themselves. The
    influence of members without links is shared equally by all. Rounds end when
    no influence changes by more than ``tolerance`` of itself. Every round writes
    one small row per member to the session's checkpoint folder; members have
    numbers there, so ids don't travel in every round. Influence is summed inside
    the tasks before the shuffle, so a member whom very many others list is no
    burden.
    """
    known = global_positions(reviewer.select("user_id").where("user_id is not null").distinct(), [F.asc("user_id")], "member")
    known = known.select("user_id", F.col("member").cast("int").alias("member"))
    lists = (friend_links(reviewer).join(known.withColumnRenamed("user_id", "friend_id"), "friend_id")
             .groupBy("user_id").agg(F.collect_list("member").alias("friends")))
    members = known.join(lists, "user_id", "left").select("member", "friends").checkpoint()
    listed = members.select(F.explode("friends").alias("member")).groupBy("member").agg(F.count(F.lit(1)).alias("listed_by"))

    current = members.select("member", F.lit(1.0).alias("influence"))
    for _ in range(max_rounds):
        # Each member passes equal shares to their friends, and their old influence to themselves for comparison.
        own = F.array(F.struct("member", F.lit(0.0).alias("share"), F.col("influence").alias("old")))
        passed = F.transform("friends", lambda f: F.struct(
            f.alias("member"), (F.col("influence") / F.size("friends")).alias("share"), F.lit(0.0).alias("old")))
        received = (members.join(current, "member").select(F.inline(F.concat(own, F.coalesce(passed, F.array()))))
                    .groupBy("member").agg(F.sum("share").alias("share"), F.sum("old").alias("old")).checkpoint())
        passed_on = received.agg(F.avg("share")).first()[0]
        if passed_on is None:
            break
        # What members without links hold is missing from the average share of 1.
        current = received.select("member", (1 - DAMPING + DAMPING * (F.col("share") + 1 - passed_on)).alias("influence"), "old")
        change = current.agg(F.max(F.abs(F.col("influence") - F.col("old")) / F.col("influence"))).first()[0]
        current = current.drop("old")
        if change <= tolerance:
            break
    else:
        raise RuntimeError(f"influence still changes by {change:.2g} after {max_rounds} rounds")
    return current.join(listed, "member", "left").join(known, "member").select(
        "user_id", F.coalesce("listed_by", F.lit(0)).alias("listed_by"), "influence")
