"""Exploratory roll-ups as runnable queries over a table folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from revlens.config import DEFAULT_AS_OF
from revlens.operators import insights as ops
from revlens.operators import reports
from revlens.plans import tables


def top_cities_by_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_cities_by_businesses(reports.business_count_by_city(tables.business(spark, tables_dir)))


def top_cities_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_cities_by_reviews(tables.business(spark, tables_dir))


def best_rated_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.best_rated_cities(tables.business(spark, tables_dir))


def worst_rated_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.worst_rated_cities(tables.business(spark, tables_dir))


def open_closed_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_closed_share(reports.business_count_by_open(tables.business(spark, tables_dir)))


def _checkin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.business_checkin_counts(tables.business(spark, tables_dir), tables.checkin(spark, tables_dir),
                                           ordered=False)


def top_cities_by_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_cities_by_checkins(_checkin_counts(spark, tables_dir))


def open_closed_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_closed_averages(_checkin_counts(spark, tables_dir))


def word_weights_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 60 leading words of positive reviews with counts scaled to the largest, for a word cloud."""
    return ops.word_weights(reports.top_words_positive(tables.review(spark, tables_dir)))


def word_weights_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 60 leading words of negative reviews with counts scaled to the largest, for a word cloud."""
    return ops.word_weights(reports.top_words_negative(tables.review(spark, tables_dir)))


def _trending(spark: SparkSession, tables_dir: str, as_of: _dt.date) -> DataFrame:
    return reports.trending_businesses(tables.business(spark, tables_dir), tables.checkin(spark, tables_dir),
                                       tables.review(spark, tables_dir), as_of, ordered=False)


def trending_high_checkins(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.trending_high_checkins(_trending(spark, tables_dir, as_of))


def trending_high_reviews(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.trending_high_reviews(_trending(spark, tables_dir, as_of))


def peak_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.peak_time_profile(reports.checkin_modes(tables.business(spark, tables_dir),
                                                       tables.checkin(spark, tables_dir)))


def city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.city_rollup(tables.business(spark, tables_dir), tables.checkin(spark, tables_dir))
