"""Sentiment labels, features, classifier and evaluation."""

from __future__ import annotations

import collections

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revlens.operators import sentiment as ops
from revlens.plans import sentiment as plans
from revlens.plans import sql as plan_sql
from tests.compare import assert_same
from tests.conftest import tables_dir

SQL_QUERIES = ["label_sentiment", "class_balance", "sentiment_split", "tokenize_reviews", "remove_stop_words"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql(spark, name, folder):
    df = getattr(plans, name)(spark, tables_dir(folder))
    assert_same(df, tables_dir(folder), plan_sql.load(name))


def test_tokens_and_labels_on_edge_rows(spark):
    # Made-up review rows for the test.
    rows = [("r1", 5.0, "Good food!"), ("r4", 3.0, "NOT good, bad café"), ("r5", 5.0, "!!!"),
            ("r6", None, None), ("r7", 4.0, "under_score MixedCase 1234 x")]
    df = spark.createDataFrame(rows, "review_id string, stars double, text string")
    tokens = {r.review_id: r.tokens for r in ops.tokenize_reviews(df).collect()}
    assert tokens == {"r1": ["good", "food"], "r4": ["good"], "r5": [], "r6": [],
                      "r7": ["under", "score", "mixedcase", "1234"]}
    labels = {r.review_id: r.positive for r in ops.label_sentiment(df).collect()}
    assert labels == {"r1": 1.0, "r4": 0.0, "r5": 1.0, "r6": 0.0, "r7": 1.0}
    balance = {r.positive: r["count"] for r in ops.class_balance(ops.label_sentiment(df)).collect()}
    assert balance == {None: 5, 1.0: 3, 0.0: 2}


def test_split_is_keyed_and_layout_free(spark):
    reviews = spark.read.parquet(f"{tables_dir('sf0.01')}/review.parquet")
    one = {tuple(r) for r in ops.sentiment_split(reviews.coalesce(1)).collect()}
    many = {tuple(r) for r in ops.sentiment_split(reviews.repartition(7)).collect()}
    assert one == many
    sides = collections.defaultdict(set)
    for rid, side in one:
        sides[rid].add(side)
    assert all(len(s) == 1 for s in sides.values())
    train = sum(1 for _, s in one if s == "train") / len(one)
    assert 0.75 < train < 0.85


def test_hashed_counts_match_the_hashing_stage(spark):
    """Bucket counts equal a brute-force count through the stage's own index function."""
    reviews = spark.read.parquet(f"{tables_dir('odd')}/review.parquet").limit(300)
    tokens = ops.tokenize_reviews(reviews).withColumn("row", F.monotonically_increasing_id()).cache()
    counts = ops.hashed_term_counts(tokens, keep=["row"]).collect()
    got = collections.defaultdict(dict)
    for r in counts:
        got[r.row][r.bucket] = r["count"]
    hasher = HashingTF(numFeatures=5000)
    for r in tokens.collect():
        expected = collections.Counter(hasher.indexOf(t) for t in r.tokens)
        assert got.get(r.row, {}) == {b: float(c) for b, c in expected.items()}
        assert sum(got.get(r.row, {}).values()) == len(r.tokens)


def test_idf_weights_match_fitted_model(spark):
    d = tables_dir("sf0.01")
    weights = {r.bucket: (r.doc_freq, r.idf) for r in plans.tf_idf_weights(spark, d).collect()}
    model, _ = plans.fit_and_save(spark, d)
    idf_stage = model.stages[3]
    doc_freq, idf = idf_stage.docFreq, idf_stage.idf.toArray()
    assert idf_stage.numDocs == plans._sides(spark, d)[0].count()
    for bucket in range(5000):
        if bucket in weights:
            frequency, weight = weights[bucket]
            # The fitted stage reports document frequencies below its minimum as 0.
            assert (frequency if frequency >= 5 else 0) == doc_freq[bucket]
            assert weight == pytest.approx(idf[bucket], abs=1e-12)
        else:
            assert doc_freq[bucket] == 0 and idf[bucket] == 0
    # Buckets with a nonzero weight; every other bucket (zero weight or unseen in training) has value 0.
    weighted = [b for b, (_, w) in weights.items() if w != 0]
    features = plans.tf_idf_features(spark, d)
    assert features.filter((F.col("value") == 0) & F.col("bucket").isin(weighted)).count() == 0
    assert features.filter((F.col("value") != 0) & ~F.col("bucket").isin(weighted)).count() == 0


def test_precision_recall_fixed_scores(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)],
                                   "prediction double, positive double")
    rows = [tuple(r) for r in ops.precision_recall_by_threshold(scored).collect()]
    assert rows[0][0] == 1.0 and rows[0][1] == pytest.approx(2 / 3) and rows[0][2] == pytest.approx(2 / 3)
    assert rows[1][0] == 0.0 and rows[1][1] == pytest.approx(3 / 5) and rows[1][2] == 1.0


def test_classifier_beats_majority_and_reloads(spark):
    d = tables_dir("sf0.01")
    acc = plans.sentiment_baseline_accuracy(spark, d).collect()[0]
    assert acc.accuracy > acc.baseline
    pairs = plans.save_sentiment_model(spark, d)
    assert pairs.filter(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    curve = plans.sentiment_classifier_job(spark, d).collect()
    recalls = [r.recall for r in curve]
    assert recalls == sorted(recalls) and curve[-1].recall == 1.0
    weights = plans.train_sentiment_model(spark, d)
    assert weights.count() == 5001 and weights.filter(F.col("bucket").isNull()).count() == 1


def test_identical_texts_score_identically(spark):
    d = tables_dir("odd")
    model, _ = plans.fit_and_save(spark, d)
    reviews = spark.read.parquet(f"{d}/review.parquet")
    scored = ops.predict_sentiment(model, reviews, keep=["text"])
    spread = (scored.groupBy(F.coalesce("text", F.lit("")).alias("t"))
              .agg(F.countDistinct("probability").alias("scores"), F.count(F.lit(1)).alias("rows")))
    assert spread.filter(F.col("rows") > 1).count() > 0
    assert spread.filter(F.col("scores") > 1).count() == 0
