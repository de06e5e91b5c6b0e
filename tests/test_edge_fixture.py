"""Reports on a small hand-made table set with nulls, orphans, ties and month limits.

The rows are made up for the test. They are written as JSON lines, the
original export format, and read with the declared schemas.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from revlens.operators import insights, reports, sentiment
from revlens.sources.tables import read_table

AS_OF = dt.date(2019, 7, 15)

BUSINESS = [
    {"business_id": "b1", "name": "Alpha", "city": "Reno", "stars": 4.5, "review_count": 10, "is_open": 1},
    {"business_id": "b2", "name": 'Joe\'s "Best", Bar', "city": "Reno", "stars": 4.5, "review_count": 30, "is_open": 0},
    {"business_id": "b3", "name": "Gamma", "city": "Tempe", "stars": 2.0, "review_count": 5, "is_open": 1},
    {"business_id": "b4", "name": "Delta", "city": None, "stars": 5.0, "review_count": 3, "is_open": 1},
]
CHECKIN = [
    {"business_id": "b1", "date": "2018-07-15 09:00:00, 2018-07-16 09:30:00, 2019-03-16 21:00:00"},
    {"business_id": "b2", "date": "2019-01-02 03:00:00, 2018-05-01 10:00:00,"},
    {"business_id": "b4", "date": "2019-06-01 12:00:00"},
    {"business_id": "b9", "date": "2019-06-01 12:00:00"},
]
REVIEW = [
    {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5.0, "date": "2018-06-16 10:00:00", "text": "Good food!"},
    {"review_id": "r2", "user_id": "u2", "business_id": "b1", "stars": 4.0, "date": "2018-06-15 10:00:00", "text": "...good"},
    {"review_id": "r3", "user_id": "u1", "business_id": "b3", "stars": 4.0, "date": "2019-08-20 10:00:00", "text": "Don't miss it"},
    {"review_id": "r4", "user_id": "u2", "business_id": "b2", "stars": 3.0, "date": "2019-07-01 10:00:00", "text": "NOT good, bad café"},
    {"review_id": "r5", "user_id": "u3", "business_id": "b9", "stars": 5.0, "date": "2019-07-01 10:00:00", "text": "!!!"},
]
REVIEWER = [
    {"user_id": "u1", "review_count": 2, "average_stars": 4.5, "yelping_since": "2018-12-31 23:59:59", "friends": "u2, u3"},
    {"user_id": "u2", "review_count": 2, "average_stars": 3.5, "yelping_since": "2010-01-01 00:00:00", "friends": "None"},
    {"user_id": "u3", "review_count": 1, "average_stars": 5.0, "yelping_since": "2015-05-05 00:00:00", "friends": None},
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    out = {}
    for name, rows in (("business", BUSINESS), ("checkin", CHECKIN), ("review", REVIEW), ("reviewer", REVIEWER)):
        path = os.path.join(root, f"{name}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(json.dumps(r, ensure_ascii=False) for r in rows) + "\n")
        out[name] = read_table(spark, path, name, fmt="json")
    return out


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ranking_and_counts(edge):
    assert [r[0] for r in rows(reports.business_ranking(edge["business"]))] == [
        "Delta", 'Joe\'s "Best", Bar', "Alpha", "Gamma"]
    assert sorted(rows(reports.business_count_by_city(edge["business"])), key=str) == sorted(
        [("Reno", 2), ("Tempe", 1), (None, 1)], key=str)
    assert sorted(rows(reports.business_count_by_open(edge["business"]))) == [(0, 1), (1, 3)]
    counts = rows(reports.business_checkin_counts(edge["business"], edge["checkin"]))
    assert [(r[0], r[5]) for r in counts] == [("Alpha", 3), ('Joe\'s "Best", Bar', 2)]


def test_words(edge):
    pos = rows(reports.top_words_positive(edge["review"]))
    assert pos == [("good", 2), ("", 1), ("food", 1), ("miss", 1)]
    neg = rows(reports.top_words_negative(edge["review"]))
    assert neg == [("bad", 1), ("caf", 1), ("good", 1)]


def test_members(edge):
    got = sorted(rows(reports.user_details(edge["reviewer"], AS_OF)))
    assert got == [("u1", 2, 4.5, 1, 2), ("u2", 2, 3.5, 9, 1)]


def test_recency_limits(edge):
    got = sorted(rows(reports.recent_positive_reviews(edge["review"], AS_OF, more_than=0)))
    assert got == [("b1", 1), ("b3", 1), ("b9", 1)]
    got = sorted(rows(reports.recent_checkins(edge["checkin"], AS_OF, more_than=0)))
    assert got == [("b1", 2), ("b2", 1), ("b4", 1), ("b9", 1)]


def test_trending_order_and_orphans(edge):
    got = rows(reports.trending_businesses(edge["business"], edge["checkin"], edge["review"], AS_OF,
                                           review_more_than=0, checkin_more_than=0))
    assert got == [("b1", "Alpha", "Reno", 1, 2), (None, None, None, 1, 1), ("b3", "Gamma", "Tempe", 1, None)]


def test_checkin_modes(edge):
    got = sorted(rows(reports.checkin_modes(edge["business"], edge["checkin"])), key=str)
    assert got == sorted([("b1", "Reno", 2018, 7, 16, 9), ("b2", "Reno", 2018, 1, 1, 3),
                          ("b4", None, 2019, 6, 1, 12), (None, None, 2019, 6, 1, 12)], key=str)
    profile = rows(insights.peak_time_profile(reports.checkin_modes(edge["business"], edge["checkin"]), ("year",)))
    assert sorted(profile) == [("year", 2018, 2), ("year", 2019, 2)]
    with pytest.raises(ValueError):
        insights.peak_time_profile(reports.checkin_modes(edge["business"], edge["checkin"]), ("minute",))


def test_labels(edge):
    balance = {r[0]: r[1] for r in rows(sentiment.class_balance(sentiment.label_sentiment(edge["review"])))}
    assert balance == {None: 5, 1.0: 4, 0.0: 1}
    tokens = dict(rows(sentiment.tokenize_reviews(edge["review"])))
    assert tokens["r4"] == ["good"] and tokens["r5"] == []


def test_month_end_clamp(spark):
    from pyspark.sql import functions as F

    from revlens.functions import is_recent
    df = spark.createDataFrame([(dt.date(2019, 1, 30),)], "d date")
    assert df.select(is_recent(F.col("d"), dt.date(2020, 2, 29), 13)).first()[0] is False


def test_list_lengths(spark):
    from revlens.functions import list_length
    df = spark.createDataFrame([("a,b,",), (",",), ("",), ("a, , b",), ("None",), (None,), (",,,",)], "s string")
    assert [r[0] for r in df.select(list_length("s")).collect()] == [2, 0, 1, 3, 1, None, 0]


def test_strict_times(spark):
    from revlens.functions import calendar_time
    samples = ["2019-02-30 12:00:00", "2019-2-28 23:59:59", "2019-02-28T23:59:59Z", " 2019-02-28 23:59:59",
               "2019-02-28 23:59:59", "28-02-2019 10:00:00", "2019/02/28 10:00:00", "", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(calendar_time("s")).collect()]
    assert got == [None, None, None, None, dt.datetime(2019, 2, 28, 23, 59, 59), None, None, None, None]


def test_options(edge, spark):
    from revlens.functions import train_test_split
    zero = sorted(rows(reports.user_details(edge["reviewer"], AS_OF, none_is_zero=True)))
    assert zero == [("u1", 2, 4.5, 1, 2), ("u2", 2, 3.5, 9, 0)]
    no_empty = rows(reports.top_words_positive(edge["review"], keep_empty=False))
    assert no_empty == [("good", 2), ("food", 1), ("miss", 1)]
    train, test = train_test_split(edge["review"], ["review_id"])
    assert train.count() + test.count() == 5
    assert not {r.review_id for r in train.collect()} & {r.review_id for r in test.collect()}
    a, b = train_test_split(edge["review"], None, seed=7)
    assert a.count() + b.count() == 5


def test_report_job_reads_json(edge, spark, tmp_path):
    from revlens.plans import jobs
    root = os.path.dirname(edge["business"].inputFiles()[0].replace("file://", ""))
    counts = {r.report: r.rows for r in jobs.review_report_job(spark, root, str(tmp_path / "out"), as_of=AS_OF,
                                                                fmt="json").collect()}
    assert counts["businessByReviews"] == 4 and counts["checkinStats"] == 4 and counts["topReviews"] == 4


def test_read_json_table_matches_read_table(edge, spark):
    from revlens.sources.tables import read_json_table
    path = edge["review"].inputFiles()[0]
    assert rows(read_json_table(spark, path, "review")) == rows(edge["review"])
