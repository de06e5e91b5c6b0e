"""Rating recommender queries and the recommender job over a table folder.

Ratings are split 80/20 by a keyed hash of the (member, business) pair (seed
42); the model trains on the train side and is evaluated on held-out rows whose
member and business both occur in training.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import SPLIT_SEED
from revlens.functions.hashing import split_fraction
from revlens.operators import ratings as ops
from revlens.plans import tables
from revlens.session import work_dir
from revlens.sources.models import save_model
from revlens.sources.versions import write_version


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rating_split(ops.ratings(tables.review(spark, tables_dir)))


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    split = _split(spark, tables_dir)
    return (split.filter(F.col("side") == "train").drop("side"), split.filter(F.col("side") == "test").drop("side"))


def rating_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir)


def index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense indexes of members and businesses, most frequent in training first."""
    train, _ = _sides(spark, tables_dir)
    users, items = ops.dense_index(train, "user_id"), ops.dense_index(train, "business_id")
    return ops.index_table(ops.RatingModel(users, items, None))


def fit_and_save(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> tuple[ops.RatingModel, str]:
    """Fit on the train side and save indexes and factors; returns the model and the path of the saved version.

    A model saved to ``model_dir`` earlier is replaced. Without ``model_dir`` the
    model goes to a new folder under the session's checkpoint root.
    """
    train, _ = _sides(spark, tables_dir)
    model = ops.train_ratings(train)
    return model, save_model(spark, model, model_dir or work_dir(spark, "rating-model"))


def train_rating_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Factor vector per training member and business; the fitted model is saved."""
    model, _ = fit_and_save(spark, tables_dir, model_dir)
    return ops.factor_table(model)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test = _sides(spark, tables_dir)
    model, _ = fit_and_save(spark, tables_dir)
    return ops.predict_ratings(model, test)


def rating_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R squared of held-out predictions."""
    return ops.regression_metrics(predict_ratings(spark, tables_dir))


def save_rating_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions of the fitted model next to those of its saved and reloaded copy."""
    _, test = _sides(spark, tables_dir)
    model, saved = fit_and_save(spark, tables_dir, model_dir)
    reloaded = ops.RatingModel.load(spark, saved)
    first = ops.predict_ratings(model, test, "u_fit", "b_fit").withColumnRenamed("prediction", "fitted")
    again = ops.predict_ratings(reloaded, first, "u_load", "b_load", keep=["fitted"])
    return again.select("user_id", "business_id", F.col("fitted").alias("prediction"),
                        F.col("prediction").alias("reloaded_prediction"))


def rating_recommender_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Split, train, save and report held-out ``(rows, rmse, r2)``."""
    _, test = _sides(spark, tables_dir)
    model, _ = fit_and_save(spark, tables_dir, model_dir)
    return ops.regression_metrics(ops.predict_ratings(model, test)).withColumnRenamed("n", "rows")


#: Training ratings whose split value is below this are for fitting candidates, the others for comparing them.
FITTING_SHARE = 0.6


def tune_rating_model_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Choose rank and regularisation by validation error, then train on all training ratings, save and test.

    Returns the candidates. The saved model's error on the test ratings, which
    take no part in the choice, is logged and stored as ``<model_dir>/test_metrics``.
    """
    model_dir = model_dir or work_dir(spark, "tuned-rating-model")
    train, test = _sides(spark, tables_dir)
    fitting = split_fraction(["user_id", "business_id"], SPLIT_SEED) < FITTING_SHARE
    tried = ops.compare_settings(train.where(fitting), train.where(~fitting))
    best = tried.where("chosen").first()
    model = ops.train_ratings(train, rank=best["rank"], reg_param=best["regularisation"])
    saved = ops.RatingModel.load(spark, save_model(spark, model, model_dir))
    metrics = write_version(spark, f"{model_dir}/test_metrics",
                            ops.regression_metrics(ops.predict_ratings(saved, test)).write.parquet)
    logging.getLogger("revlens").info("rank %s, regularisation %s: test rmse %s", best["rank"], best["regularisation"],
                                      spark.read.parquet(metrics).first()["rmse"])
    return tried
