"""The streaming reports: plans over streaming DataFrames, and how each result is finished.

The aggregations reuse the batch operators, so a stream and its batch report
share one definition of every rule (recency, words, labels, modes).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import (CHECKIN_MONTHS, CHECKIN_MORE_THAN, DEFAULT_AS_OF, REVIEW_MONTHS,
                            REVIEW_MORE_THAN)
from revlens.operators import reports, sentiment
from revlens.operators.parsing import checkin_entries


def positive_review_counts(reviews: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                           months: int = REVIEW_MONTHS) -> DataFrame:
    """Running recent positive reviews per business (no cut-off)."""
    return reports.recent_positive_reviews(reviews, as_of, months, more_than=None)


def word_counts(reviews: DataFrame) -> DataFrame:
    """Running occurrences of non-stop words per sentiment."""
    return reports.word_counts(reviews)


def label_counts(reviews: DataFrame) -> DataFrame:
    """Running review count per sentiment label."""
    return sentiment.label_sentiment(reviews).groupBy("positive").agg(F.count(F.lit(1)).alias("count"))


def checkin_time_modes(checkins: DataFrame) -> DataFrame:
    """Running modal year, month, day and hour per business over all its check-in rows."""
    return reports.checkin_time_modes(checkin_entries(checkins))


def recent_checkin_rows(checkins: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, months: int = CHECKIN_MONTHS,
                        more_than: int = CHECKIN_MORE_THAN) -> DataFrame:
    """Recent check-ins per arriving check-in row (row-wise, no state)."""
    return reports.recent_checkins(checkins, as_of, months, more_than)


def trending_from_counts(counts: DataFrame, checkin: DataFrame, business: DataFrame,
                         as_of: _dt.date = DEFAULT_AS_OF, review_more_than: int = REVIEW_MORE_THAN,
                         checkin_months: int = CHECKIN_MONTHS,
                         checkin_more_than: int = CHECKIN_MORE_THAN) -> DataFrame:
    """The trending report from the current per-business counts and the static check-in and business tables."""
    positive = counts.filter(F.col("positive_reviews") > review_more_than)
    return reports.trending_join(positive, reports.recent_checkins(checkin, as_of, checkin_months, checkin_more_than),
                                 business)


def scored_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``(review_id, probability, prediction)`` for arriving reviews, scored by a saved classifier."""
    return sentiment.predict_sentiment(model, reviews).select("review_id", "probability", "prediction")
