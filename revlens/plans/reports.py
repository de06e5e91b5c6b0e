"""The standard reports and table parsers as runnable queries over a table folder."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULT_AS_OF
from revlens.functions import calendar_time
from revlens.operators import parsing
from revlens.operators import reports as ops
from revlens.plans import tables

LOG = logging.getLogger("revlens")


def read_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business table with its six declared columns, every row kept."""
    return tables.business(spark, tables_dir)


def read_review(spark: SparkSession, tables_dir: str, report_unparsed: bool = True) -> DataFrame:
    """Reviews with the review time parsed; every row kept.

    With ``report_unparsed`` the number of rows whose date is not a real
    ``yyyy-MM-dd HH:mm:ss`` time is counted (one aggregate over the date
    column) and logged.
    """
    reviews = tables.review(spark, tables_dir)
    if report_unparsed:
        row = reviews.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(calendar_time("date").isNull()).alias("unparsed")).first()
        LOG.info("review dates: %d of %d rows could not be parsed", row["unparsed"], row["rows"])
    return parsing.review_with_time(reviews)


def read_reviewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with the sign-up time parsed and the friend list split."""
    return parsing.reviewer_profile(tables.reviewer(spark, tables_dir))


def checkin_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid check-in time."""
    return parsing.checkin_entries(tables.checkin(spark, tables_dir))


def business_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.business_ranking(tables.business(spark, tables_dir))


def business_count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.business_count_by_city(tables.business(spark, tables_dir))


def business_count_by_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.business_count_by_open(tables.business(spark, tables_dir))


def business_checkin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.business_checkin_counts(tables.business(spark, tables_dir), tables.checkin(spark, tables_dir))


def top_words_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_words_positive(tables.review(spark, tables_dir))


def top_words_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_words_negative(tables.review(spark, tables_dir))


def user_details(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.user_details(tables.reviewer(spark, tables_dir), as_of)


def recent_positive_reviews(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.recent_positive_reviews(tables.review(spark, tables_dir), as_of)


def recent_checkins(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.recent_checkins(tables.checkin(spark, tables_dir), as_of)


def trending_businesses(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.trending_businesses(tables.business(spark, tables_dir), tables.checkin(spark, tables_dir),
                                   tables.review(spark, tables_dir), as_of)


def checkin_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.checkin_modes(tables.business(spark, tables_dir), tables.checkin(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading words of positive and negative reviews with counts within 0.001 of the word total."""
    from revlens.operators.approx import approx_top_words as top

    return top(tables.review(spark, tables_dir))


def time_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored times of each table cannot be read as real calendar times."""
    return parsing.time_parse_quality(tables.review(spark, tables_dir), tables.reviewer(spark, tables_dir),
                                      tables.checkin(spark, tables_dir))
