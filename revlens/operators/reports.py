"""The nine standard reports over businesses, check-ins, reviews and members.

Every report is one lazy plan of built-in expressions. Lists are reduced to
counts inside their row before any join, aggregations combine map-side before
their shuffle, and joins carry only the columns the output needs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import (CHECKIN_MONTHS, CHECKIN_MORE_THAN, DEFAULT_AS_OF, REVIEW_MONTHS,
                            REVIEW_MORE_THAN)
from revlens.functions import (ENGLISH_STOP_WORDS, calendar_date, is_recent, list_length,
                               review_words, sentiment_of)
from revlens.operators.parsing import checkin_entries

# ---------------------------------------------------------------- businesses


def business_ranking(business: DataFrame) -> DataFrame:
    """Every business row by listed stars, then listed review count, both descending, nulls last."""
    return (business.select("name", "city", "stars", "review_count")
            .orderBy(F.desc_nulls_last("stars"), F.desc_nulls_last("review_count")))


def business_count_by_city(business: DataFrame) -> DataFrame:
    """Business rows per city exactly as stored (null is one group), most first."""
    return business.groupBy("city").count().orderBy(F.desc("count"))


def business_count_by_open(business: DataFrame) -> DataFrame:
    """Business rows per ``is_open`` value (null is one group)."""
    return business.groupBy("is_open").count()


def checkin_list_counts(checkin: DataFrame) -> DataFrame:
    """``(business_id, checkin_count)`` per check-in row with a list, counted inside the row."""
    return (checkin.filter(F.col("date").isNotNull())
            .select("business_id", list_length("date").alias("checkin_count")))


def business_checkin_counts(business: DataFrame, checkin: DataFrame, ordered: bool = True) -> DataFrame:
    """Each business row paired with each of its check-in rows, with the list length.

    Pairs with a null name, city, open flag, review count, stars or list are
    dropped, so this is an inner join; repeated rows on either side multiply.
    Largest lists first, unless ``ordered`` is false (for inputs of further
    aggregation).
    """
    listed = business.dropna(subset=["business_id", "name", "city", "is_open", "review_count", "stars"])
    pairs = (listed.join(checkin_list_counts(checkin), "business_id")
             .select("name", "city", "is_open", "review_count", "stars", "checkin_count"))
    return pairs.orderBy(F.desc("checkin_count")) if ordered else pairs

# ---------------------------------------------------------------- words


def word_counts(review: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Occurrences of each non-stop word per sentiment: ``(sentiment, word, count)``.

    Reviews with null stars or null text are skipped; repeated rows count again.
    One pass over the reviews serves both sentiments. Counting is combined
    map-side, so a hot word costs one row per task in the shuffle, and the stop
    list is applied to the distinct words after counting.
    """
    words = (review.filter(F.col("text").isNotNull() & F.col("stars").isNotNull())
             .select(sentiment_of("stars").alias("sentiment"),
                     F.explode(review_words("text", keep_empty)).alias("word")))
    return (words.groupBy("sentiment", F.lower("word").alias("word"))
            .agg(F.count(F.lit(1)).alias("count"))
            .filter(~F.col("word").isin(*ENGLISH_STOP_WORDS)))


def top_words(counts: DataFrame, sentiment: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of one sentiment, ties by word ascending."""
    return (counts.filter(F.col("sentiment") == sentiment).select("word", "count")
            .orderBy(F.desc("count"), F.asc("word")).limit(k))


def top_words_positive(review: DataFrame, k: int = 100, keep_empty: bool = True) -> DataFrame:
    """Most frequent non-stop words of reviews rated above three stars."""
    return top_words(word_counts(review.filter(F.col("stars") > 3), keep_empty), "positive", k)


def top_words_negative(review: DataFrame, k: int = 100, keep_empty: bool = True) -> DataFrame:
    """Most frequent non-stop words of reviews rated three stars or fewer."""
    return top_words(word_counts(review.filter(F.col("stars") <= 3), keep_empty), "negative", k)

# ---------------------------------------------------------------- members


def user_details(reviewer: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, none_is_zero: bool = False) -> DataFrame:
    """Per member: review count, average stars, calendar years since joining, friend count.

    Members with a null field, or whose sign-up text does not start with an
    integer year, are dropped. The year is the text before the first ``-`` of
    the part before the first space, so ``2015-13-01 00:00:00`` still gives
    2015. The literal ``None`` (no friends) counts as one piece like any other
    text, unless ``none_is_zero``.
    """
    kept = reviewer.dropna(subset=["user_id", "review_count", "average_stars", "yelping_since", "friends"])
    year_text = F.substring_index(F.substring_index("yelping_since", " ", 1), "-", 1)
    join_year = F.when(year_text.rlike(r"^\+?[0-9]+\z"), year_text.try_cast("int"))
    friends = list_length("friends")
    if none_is_zero:
        friends = F.when(F.col("friends") == "None", F.lit(0).cast("bigint")).otherwise(friends)
    return (kept.select("user_id", "review_count", "average_stars",
                        (F.year(F.lit(as_of)) - join_year).alias("yelping_for"),
                        friends.alias("friends"))
            .filter(F.col("yelping_for").isNotNull()))

# ---------------------------------------------------------------- trending


def recent_positive_reviews(review: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, months: int = REVIEW_MONTHS,
                            more_than: int | None = REVIEW_MORE_THAN) -> DataFrame:
    """Per business, positive reviews written under ``months`` whole months before ``as_of``.

    Only counts above ``more_than`` are kept (``None`` keeps every business with
    one). Rows with a null id, business or date, or a date that is not a real
    day, are skipped; future dates count as recent.
    """
    qualifying = (review.filter((F.col("stars") > 3) & F.col("review_id").isNotNull()
                                & F.col("business_id").isNotNull() & F.col("date").isNotNull())
                  .filter(is_recent(calendar_date("date"), as_of, months)))
    counts = qualifying.groupBy("business_id").agg(F.count(F.lit(1)).alias("positive_reviews"))
    return counts if more_than is None else counts.filter(F.col("positive_reviews") > more_than)


def recent_checkin_count(date: str, as_of: _dt.date, months: int):
    """Column: entries of a check-in list under ``months`` whole months before ``as_of``."""
    return F.size(F.filter(F.split(date, ","),
                           lambda p: is_recent(calendar_date(F.trim(p)), as_of, months))).cast("bigint")


def recent_checkins(checkin: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, months: int = CHECKIN_MONTHS,
                    more_than: int = CHECKIN_MORE_THAN) -> DataFrame:
    """Per check-in row, recent entries, kept when more than ``more_than``.

    Computed inside each row with an array filter: no shuffle, and rows of one
    business are never merged.
    """
    rows = (checkin.filter(F.col("business_id").isNotNull() & F.col("date").isNotNull())
            .select("business_id", recent_checkin_count("date", as_of, months).alias("checkins")))
    return rows.filter(F.col("checkins") > more_than)


def trending_join(positive: DataFrame, checkins: DataFrame, business: DataFrame, ordered: bool = True) -> DataFrame:
    """Joins recent positive-review counts to recent check-in rows and to business rows.

    Both joins are left joins from the review side; ``business_id``, ``name`` and
    ``city`` come from the business row, so they are null for an unknown
    business, and ``checkins`` is null without a qualifying check-in row.
    Ordered by check-ins (nulls last), then positive reviews, unless
    ``ordered`` is false (for inputs of further aggregation, where a sort
    would be wasted).
    """
    r = positive.select(F.col("business_id").alias("r_business_id"), "positive_reviews")
    c = checkins.select(F.col("business_id").alias("c_business_id"), "checkins")
    b = business.select("business_id", "name", "city")
    joined = (r.join(c, r.r_business_id == c.c_business_id, "left")
              .join(b, r.r_business_id == b.business_id, "left")
              .select(b.business_id, "name", "city", "positive_reviews", "checkins"))
    return joined.orderBy(F.desc_nulls_last("checkins"), F.desc("positive_reviews")) if ordered else joined


def trending_businesses(business: DataFrame, checkin: DataFrame, review: DataFrame,
                        as_of: _dt.date = DEFAULT_AS_OF, review_months: int = REVIEW_MONTHS,
                        review_more_than: int = REVIEW_MORE_THAN, checkin_months: int = CHECKIN_MONTHS,
                        checkin_more_than: int = CHECKIN_MORE_THAN, ordered: bool = True) -> DataFrame:
    """Businesses with many recent positive reviews, with their recent check-ins, name and city."""
    return trending_join(recent_positive_reviews(review, as_of, review_months, review_more_than),
                         recent_checkins(checkin, as_of, checkin_months, checkin_more_than),
                         business, ordered)

# ---------------------------------------------------------------- check-in times


def checkin_time_modes(entries: DataFrame) -> DataFrame:
    """Per business, the most frequent year, month, day of month and hour, each independently.

    Ties go to the smallest value. ``mode`` keeps a small value-to-count map per
    group (at most a few dozen keys per part) and merges map-side, so even a
    business holding a large share of all check-ins costs one small map per task.
    """
    t = F.col("checkin_time")
    return (entries.groupBy("business_id")
            .agg(F.mode(F.year(t), True).alias("year"), F.mode(F.month(t), True).alias("month"),
                 F.mode(F.dayofmonth(t), True).alias("day"), F.mode(F.hour(t), True).alias("hour")))


def attach_city(modes: DataFrame, business: DataFrame) -> DataFrame:
    """Left join of per-business modes to business rows; id and city come from the business side."""
    m = modes.withColumnRenamed("business_id", "m_business_id")
    b = business.select("business_id", "city")
    return (m.join(b, m.m_business_id == b.business_id, "left")
            .select(b.business_id, "city", "year", "month", "day", "hour"))


def checkin_modes(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Modal check-in year, month, day and hour per business with valid check-ins, with its city."""
    return attach_city(checkin_time_modes(checkin_entries(checkin)), business)
