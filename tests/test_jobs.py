"""The report job, the analysis job and CSV reports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from revlens.plans import jobs, reports
from revlens.sources.csv_reports import read_csv_report, write_csv_report
from revlens.sources.tables import read_table, validate_columns
from tests.conftest import tables_dir

REPORT_QUERIES = {
    "businessByReviews": reports.business_ranking, "businessByCity": reports.business_count_by_city,
    "businessByIsOpen": reports.business_count_by_open, "businessCheckins": reports.business_checkin_counts,
    "topReviews": reports.top_words_positive, "worstReviews": reports.top_words_negative,
    "userDetails": reports.user_details, "trendingBusiness": reports.trending_businesses,
    "checkinStats": reports.checkin_modes,
}


def test_report_job_counts_files_and_refusal(spark, scratch):
    d = tables_dir("odd")
    out = os.path.join(scratch, "reports")
    counts = {r.report: r.rows for r in jobs.review_report_job(spark, d, out).collect()}
    assert set(counts) == set(jobs.REPORT_NAMES)
    for name, query in REPORT_QUERIES.items():
        assert counts[name] == query(spark, d).count(), name
        data_files = glob.glob(os.path.join(out, name, "part-*"))
        assert len(data_files) == 1
        with open(data_files[0], encoding="utf-8") as f:
            assert f.readline().strip() != ""
    ranking = read_csv_report(spark, os.path.join(out, "businessByReviews"), jobs.RANKING_SCHEMA)
    assert [tuple(r) for r in ranking.collect()] == [tuple(r) for r in reports.business_ranking(spark, d).collect()]
    before = sorted(glob.glob(os.path.join(out, "*", "*")))
    with pytest.raises(FileExistsError):
        jobs.review_report_job(spark, d, out)
    assert sorted(glob.glob(os.path.join(out, "*", "*"))) == before
    again = jobs.review_report_job(spark, d, out, overwrite=True)
    assert {r.report: r.rows for r in again.collect()} == counts


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up names with quotes, commas, spaces, accents, empty strings and nulls.
    rows = [('Joe\'s "Best", Bar', " Reno", 4.5, 30), ("Café, Ünïcode", "Tempe ", 2.0, 1),
            ("", "", None, None), (None, None, 1.0, 2), ("line\nbreak", "x", 3.0, 3)]
    df = spark.createDataFrame(rows, jobs.RANKING_SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv_report(df, path)
    back = read_csv_report(spark, path, jobs.RANKING_SCHEMA)
    assert [tuple(r) for r in back.collect()] == rows
    with pytest.raises(Exception):
        write_csv_report(df, path)
    write_csv_report(df, path, overwrite=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1


def test_write_csv_report_query(spark, scratch):
    d = tables_dir("odd")
    back = jobs.write_csv_report(spark, d, os.path.join(scratch, "ranking"))
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in reports.business_ranking(spark, d).collect()]


def test_schema_validation(spark, scratch):
    good = T.StructType([T.StructField("a", T.LongType())])
    validate_columns(T.StructType([T.StructField("a", T.IntegerType())]), good, "t")
    with pytest.raises(ValueError):
        validate_columns(T.StructType([T.StructField("b", T.LongType())]), good, "t")
    with pytest.raises(TypeError):
        validate_columns(T.StructType([T.StructField("a", T.StringType())]), good, "t")
    path = os.path.join(scratch, "business.parquet")
    spark.createDataFrame([("x", "n")], "business_id string, name string").write.parquet(path)
    with pytest.raises(ValueError):
        read_table(spark, path, "business")
    business = read_table(spark, f"{tables_dir('odd')}/business.parquet", "business")
    assert business.columns == ["business_id", "name", "city", "stars", "review_count", "is_open"]
    assert business.count() == spark.read.parquet(f"{tables_dir('odd')}/business.parquet").count()


def test_a_rerun_replaces_the_model_and_deletes_nothing(spark, scratch):
    from revlens.plans import ratings, sentiment
    from revlens.sources.models import load_rating_model
    from revlens.sources.versions import current_version
    d, own = tables_dir("sf0.001"), os.path.join(scratch, "notes.txt")
    with open(own, "w") as file:
        file.write("mine")
    for plan in (sentiment, ratings):
        folder = os.path.join(scratch, plan.__name__)
        first, second = plan.fit_and_save(spark, d, folder)[1], plan.fit_and_save(spark, d, folder)[1]
        assert first != second == current_version(spark, folder) and os.path.exists(first)
    assert load_rating_model(spark, folder).user_index.count() > 0 and os.path.exists(own)


def test_save_and_load_models(spark, scratch):
    from revlens.plans import ratings, sentiment
    from revlens.sources.models import load_rating_model, load_sentiment_model, save_model
    d = tables_dir("sf0.001")
    model, _ = sentiment.fit_and_save(spark, d)
    save_model(spark, model, os.path.join(scratch, "s"))
    assert len(load_sentiment_model(spark, os.path.join(scratch, "s")).stages) == len(model.stages)
    rating, _ = ratings.fit_and_save(spark, d)
    save_model(spark, rating, os.path.join(scratch, "r"))
    assert load_rating_model(spark, os.path.join(scratch, "r")).user_index.count() == rating.user_index.count()


def test_read_review_reports_unparsed_dates(spark, caplog):
    import logging

    from revlens.plans import reports
    with caplog.at_level(logging.INFO, logger="revlens"):
        df = reports.read_review(spark, tables_dir("odd"))
    assert any("could not be parsed" in r.getMessage() for r in caplog.records)
    unparsed = df.filter("review_time IS NULL").count()
    assert any(r.getMessage().startswith(f"review dates: {unparsed} of ") for r in caplog.records)
