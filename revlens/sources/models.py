"""Saving and loading fitted models.

A model folder keeps every version that was saved to it; loading takes the last.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from revlens.operators.ratings import RatingModel
from revlens.sources.versions import current_version, write_version


def save_model(spark: SparkSession, model: PipelineModel | RatingModel, folder: str) -> str:
    """Save a fitted classifier pipeline or rating model to ``folder``, replacing an earlier one.

    Returns the path of the saved version.
    """
    return write_version(spark, folder, model.save)


def load_sentiment_model(spark: SparkSession, folder: str) -> PipelineModel:
    return PipelineModel.load(current_version(spark, folder) or folder)


def load_rating_model(spark: SparkSession, folder: str) -> RatingModel:
    return RatingModel.load(spark, current_version(spark, folder) or folder)
