"""Sentiment classifier queries and the classifier job over a table folder.

Training rows are the ``train`` side of the keyed split of reviews (seed 42);
scores and metrics use only the held-out ``test`` side.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.config import SPLIT_SEED
from revlens.operators import sentiment as ops
from revlens.plans import tables
from revlens.session import work_dir
from revlens.sources.models import save_model


def _sides(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    reviews = ops.with_side(tables.review(spark, tables_dir), seed)
    return reviews.filter(F.col("side") == "train"), reviews.filter(F.col("side") == "test")


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.label_sentiment(tables.review(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.class_balance(ops.label_sentiment(tables.review(spark, tables_dir)))


def sentiment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sentiment_split(tables.review(spark, tables_dir))


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize_reviews(tables.review(spark, tables_dir))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.remove_stop_words(ops.tokenize_reviews(tables.review(spark, tables_dir)))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hashed_term_counts(ops.tokenize_reviews(tables.review(spark, tables_dir)))


def _train_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _sides(spark, tables_dir)
    return ops.tf_idf_weights(ops.hashed_term_counts(ops.tokenize_reviews(train)), train)


def tf_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_weights(spark, tables_dir)


def tf_idf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = ops.hashed_term_counts(ops.tokenize_reviews(tables.review(spark, tables_dir)))
    return ops.tf_idf_features(counts, _train_weights(spark, tables_dir))


def fit_and_save(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the classifier on the train side and save the whole fitted pipeline; returns it and the saved version's path.

    A model saved to ``model_dir`` earlier is replaced. Without ``model_dir`` the
    model goes to a new folder under the session's checkpoint root.
    """
    train, _ = _sides(spark, tables_dir)
    model = ops.train_sentiment(train)
    return model, save_model(spark, model, model_dir or work_dir(spark, "sentiment-model"))


def train_sentiment_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The fitted weights per hash bucket, plus the intercept (bucket null); the model is saved."""
    model, _ = fit_and_save(spark, tables_dir, model_dir)
    schema = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(ops.model_weights(model), schema)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test = _sides(spark, tables_dir)
    model, _ = fit_and_save(spark, tables_dir)
    return ops.predict_sentiment(model, test)


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)


def precision_recall_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.precision_recall_by_threshold(_scored(spark, tables_dir))


def sentiment_baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier next to the majority-class rate."""
    return ops.baseline_accuracy(_scored(spark, tables_dir))


def save_sentiment_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores of the fitted model next to those of its saved and reloaded copy, per test row."""
    _, test = _sides(spark, tables_dir)
    model, saved = fit_and_save(spark, tables_dir, model_dir)
    reloaded = PipelineModel.load(saved)
    fitted = (ops.predict_sentiment(model, test, keep=["text", "stars"])
              .select("review_id", "text", "stars", F.col("prediction").alias("fitted_prediction")))
    again = ops.predict_sentiment(reloaded, fitted, keep=["fitted_prediction"])
    return again.select("review_id", F.col("fitted_prediction").alias("prediction"),
                        F.col("prediction").alias("reloaded_prediction"))


def sentiment_classifier_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Label, report class balance, split, train, save, and report held-out precision and recall.

    The class balance is printed; the returned table is precision and recall
    per predicted label on the held-out side.
    """
    reviews = tables.review(spark, tables_dir)
    balance = ops.class_balance(ops.label_sentiment(reviews))
    for row in balance.orderBy(F.asc_nulls_first("positive")).collect():
        label = "total" if row.positive is None else f"positive={row.positive}"
        print(f"reviews {label}: {row['count']}")
    _, test = _sides(spark, tables_dir)
    model, _ = fit_and_save(spark, tables_dir, model_dir)
    return ops.precision_recall_by_threshold(ops.predict_sentiment(model, test))
