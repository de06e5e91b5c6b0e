"""Streaming reports equal their batch reports, also across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens.plans import reports, sentiment, streams
from tests.compare import normalise
from tests.conftest import tables_dir


def same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(normalise([tuple(r) for r in a.collect()]), key=key) == \
        sorted(normalise([tuple(r) for r in b.collect()]), key=key)


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory):
    """A copy of the odd tables whose review and check-in rows arrive as files, in two waves."""
    root = str(tmp_path_factory.mktemp("arriving"))
    src = tables_dir("odd")
    spark.read.parquet(f"{src}/business.parquet").write.parquet(f"{root}/business.parquet")
    waves = {}
    for name in ("review", "checkin"):
        rows = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_n", F.monotonically_increasing_id())
        half = rows.approxQuantile("_n", [0.5], 0)[0]
        waves[name] = (rows.filter(F.col("_n") <= half).drop("_n"), rows.filter(F.col("_n") > half).drop("_n"))
        waves[name][0].repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root, waves


def second_wave(root, waves):
    for name, (_, later) in waves.items():
        later.repartition(2).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_streams_resume_without_loss_or_double_counting(spark, arriving, scratch):
    root, waves = arriving
    runs = {
        "positive": lambda w: streams.stream_recent_positive_reviews(spark, root, w, max_files=1, snapshot_every=2),
        "words": lambda w: streams.stream_review_word_counts(spark, root, w, max_files=2, snapshot_every=1),
        "balance": lambda w: streams.stream_class_balance(spark, root, w, max_files=1, snapshot_every=3),
        "trending": lambda w: streams.stream_trending_businesses(spark, root, w),
        "modes": lambda w: streams.stream_checkin_modes(spark, root, w, max_files=1, snapshot_every=2),
        "checkins": lambda w: streams.stream_recent_checkins(spark, root, w),
    }
    work = {k: os.path.join(scratch, k) for k in runs}
    for k, go in runs.items():
        go(work[k]).collect()
    second_wave(root, waves)
    final = {k: go(work[k]) for k, go in runs.items()}
    from revlens.operators import reports as ops
    review, checkin = spark.read.parquet(f"{root}/review.parquet"), spark.read.parquet(f"{root}/checkin.parquet")
    assert review.count() == spark.read.parquet(f"{tables_dir('odd')}/review.parquet").count()
    assert same(final["positive"], ops.recent_positive_reviews(review, more_than=None))
    assert same(final["words"], ops.word_counts(review))
    assert same(final["balance"], sentiment.class_balance(spark, root))
    assert same(final["trending"], reports.trending_businesses(spark, root))
    assert same(final["modes"], reports.checkin_modes(spark, root))
    assert same(final["checkins"], ops.recent_checkins(checkin))
    top = (final["words"].filter(F.col("sentiment") == "positive").orderBy(F.desc("count"), "word").limit(100)
           .select("word", "count"))
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in ops.top_words_positive(review).collect()]


def test_score_stream_matches_batch_scores(spark, scratch):
    d = tables_dir("sf0.01")
    model, model_dir = sentiment.fit_and_save(spark, d)
    scored = streams.stream_score_reviews(spark, d, os.path.join(scratch, "score"), model_dir=model_dir)
    from revlens.operators import sentiment as ops
    batch = ops.predict_sentiment(model, spark.read.parquet(f"{d}/review.parquet")).select(
        "review_id", "probability", "prediction")
    assert same(scored, batch)


def test_latest_batch_wins_and_repeats_collapse(spark, scratch):
    from pyspark.sql import types as T

    from revlens.streaming.runner import read_latest
    out = os.path.join(scratch, "merged")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    spark.createDataFrame([("a", 1), ("b", 5)], schema).write.parquet(f"{out}/changes/batch=0")
    spark.createDataFrame([("a", 3)], schema).write.parquet(f"{out}/changes/batch=1")
    # A batch written twice (say, replayed after a failure) carries the same totals twice.
    spark.createDataFrame([("c", 2), ("c", 2)], schema).write.parquet(f"{out}/changes/batch=2")
    got = sorted(tuple(r) for r in read_latest(spark, out, schema, ["k"]).collect())
    assert got == [("a", 3), ("b", 5), ("c", 2)]
    assert sorted(tuple(r) for r in read_latest(spark, out, schema, ["k"], upto=0).collect()) == [("a", 1), ("b", 5)]
    # A snapshot up to batch 1 replaces the changes it covers; later changes still win.
    spark.createDataFrame([("a", 3), ("b", 5)], schema).write.parquet(f"{out}/snapshots/upto=1")
    spark.createDataFrame([("b", 9)], schema).write.parquet(f"{out}/changes/batch=3")
    got = sorted(tuple(r) for r in read_latest(spark, out, schema, ["k"]).collect())
    assert got == [("a", 3), ("b", 9), ("c", 2)]
    assert read_latest(spark, os.path.join(scratch, "missing"), schema, ["k"]).count() == 0


def test_continuous_stream_can_run_and_stop(spark, scratch):
    from revlens.operators.sentiment import with_total
    from revlens.schemas import REVIEW
    from revlens.streaming import queries as q
    from revlens.streaming.runner import read_latest, read_stream, start_update
    d = tables_dir("odd")
    stream = read_stream(spark, f"{d}/review.parquet", REVIEW)
    query = start_update(q.label_counts(stream), os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                         ["positive"], available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = with_total(read_latest(spark, os.path.join(scratch, "out"), streams.CLASS_BALANCE, ["positive"]))
    assert same(got, sentiment.class_balance(spark, d))
