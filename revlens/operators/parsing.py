"""Typed views of the raw tables: parsed times, split lists, one row per check-in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from revlens.functions import calendar_time, split_trimmed


def review_with_time(review: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Reviews with ``review_time`` parsed from ``date``; every row kept, text untouched.

    ``review_time`` is null when ``date`` is null, blank, malformed or not a real
    time. With an ``Observation``, the number of such rows (``unparsed_dates``)
    and the row count (``rows``) are collected during whatever action runs the
    result, without another scan. (In Spark 4.1 a session that has used an
    ``Observation`` can no longer score with a freshly fitted, unsaved
    logistic-regression model; ``time_parse_quality`` gives the same counts as
    a table.)
    """
    out = review.select("review_id", "user_id", "business_id", "stars",
                        calendar_time("date").alias("review_time"), "text")
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("review_time").isNull()).alias("unparsed_dates"))
    return out


def friend_ids(friends: str) -> Column:
    """The ids in a friend list: null for a null list, none for the literal ``None``."""
    friends = F.col(friends)
    return (F.when(friends.isNull(), F.lit(None))
            .when(friends == "None", F.array().cast("array<string>"))
            .otherwise(split_trimmed(friends)))


def reviewer_profile(reviewer: DataFrame) -> DataFrame:
    """Members with ``yelping_since_time`` parsed and ``friends`` split into ``friend_ids``.

    ``friend_ids`` is null for a null list and empty for the literal ``None``;
    otherwise the trimmed, non-blank pieces in stored order, repeats kept.
    """
    return reviewer.select("user_id", "review_count", "average_stars",
                           calendar_time("yelping_since").alias("yelping_since_time"),
                           friend_ids("friends").alias("friend_ids"))


def checkin_entries(checkin: DataFrame) -> DataFrame:
    """One row per valid check-in time: ``(business_id, checkin_time)``.

    Lists are split on every comma and each piece trimmed; blank pieces and
    pieces that are not exactly a real ``yyyy-MM-dd HH:mm:ss`` time are skipped.
    Rows with a null id or list give nothing. The list is split inside the row,
    so a very long list never needs a shuffle.
    """
    pieces = (checkin.filter(F.col("business_id").isNotNull() & F.col("date").isNotNull())
              .select("business_id", F.explode(F.split("date", ",")).alias("piece")))
    return (pieces.select("business_id", calendar_time(F.trim("piece")).alias("checkin_time"))
            .filter(F.col("checkin_time").isNotNull()))


def time_parse_quality(review: DataFrame, reviewer: DataFrame, checkin: DataFrame) -> DataFrame:
    """Rows and unparsable times per time column: ``(source, rows, unparsed)``.

    ``review.date`` and ``reviewer.yelping_since`` count rows, null or blank
    values included; ``checkin.date`` counts the non-blank pieces of the lists
    of rows that have an id and a list. One aggregation per table, no shuffle
    beyond the final three rows.
    """
    def counted(df: DataFrame, source: str, value: str) -> DataFrame:
        return df.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(calendar_time(value).isNull()).alias("unparsed"))

    pieces = (checkin.filter(F.col("business_id").isNotNull() & F.col("date").isNotNull())
              .select(F.explode(F.split("date", ",")).alias("piece"))
              .select(F.trim("piece").alias("piece")).filter(F.col("piece") != ""))
    return (counted(review, "review.date", "date")
            .unionByName(counted(reviewer, "reviewer.yelping_since", "yelping_since"))
            .unionByName(counted(pieces, "checkin.date", "piece")))
