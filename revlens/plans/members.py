"""Recommendation, history and storage queries and jobs over a table folder.

Jobs write to the folder that they are given, or to a new one under the
session's checkpoint root, and replace what an earlier run left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import calendar_time
from revlens.operators import competitors, history, influence, ratings, recommendations, reports, upkeep
from revlens.plans import tables
from revlens.session import work_dir
from revlens.sources.merged import merge_rows, read_merged
from revlens.sources.models import save_model
from revlens.sources.versions import write_version


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the current version of ``folder`` and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(write_version(spark, folder, df.write.parquet))


def user_details_none_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member report with the literal ``None`` counted as no friends."""
    return reports.user_details(tables.reviewer(spark, tables_dir), none_is_zero=True)


def business_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.activity_by_month(tables.review(spark, tables_dir), tables.checkin(spark, tables_dir))


def business_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.complaint_words(tables.review(spark, tables_dir))


def friend_recommendations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten businesses that most friends of each member like, stored for serving."""
    found = recommendations.friend_recommendations(tables.reviewer(spark, tables_dir), tables.review(spark, tables_dir))
    return _stored(found, out_dir or work_dir(spark, "friend-recommendations"))


def recommend_businesses_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on all ratings, save the model, and store each member's ten best unrated businesses.

    The model goes to ``<out_dir>/model``, the list to ``<out_dir>/recommendations``.
    """
    out_dir = out_dir or work_dir(spark, "recommendations")
    rated = ratings.ratings(tables.review(spark, tables_dir))
    saved = save_model(spark, ratings.train_ratings(rated), f"{out_dir}/model")
    found = recommendations.recommend_unrated(ratings.RatingModel.load(spark, saved), rated)
    return _stored(found, f"{out_dir}/recommendations")


STORED_REVIEW = ["review_id", "user_id", "business_id", "stars", "review_time", "text"]


def merge_reviews(review: DataFrame, folder: str) -> tuple[int, int]:
    """Merge a delivery of reviews into the stored table; returns how many reviews, and how many unusable ones, were new.

    Reviews without a business, stars or a real time are set aside in a table of their own.
    """
    timed = review.withColumn("review_time", calendar_time("date"))
    lacks = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("business_id", "stars", "review_time")])
    month = F.date_format("review_time", "yyyy-MM").alias("month")
    new = merge_rows(timed.where(lacks.isNull()).select(*STORED_REVIEW, month), f"{folder}/reviews", "review_id", "month")
    aside = timed.where(lacks.isNotNull()).select(*review.columns, lacks.alias("lacks"))
    return new, merge_rows(aside, f"{folder}/unusable", "review_id", "lacks")


def merged_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reviews of ``merge_reviews``, one row each."""
    kinds = {"stars": T.DoubleType(), "review_time": T.TimestampNTZType()}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in [*STORED_REVIEW, "month"]])
    return read_merged(spark, f"{folder}/reviews", schema).select(*STORED_REVIEW)


def merge_reviews_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the review table into the stored one, twice as after a repeated delivery, and return what is stored."""
    folder = store_dir or work_dir(spark, "reviews")
    for _ in range(2):
        merge_reviews(tables.review(spark, tables_dir), folder)
    return merged_reviews(spark, folder)


def similar_businesses_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten businesses liked by the most similar members, for each business, stored for serving."""
    found = recommendations.similar_businesses(tables.review(spark, tables_dir))
    return _stored(found, out_dir or work_dir(spark, "similar-businesses"))


def clean_business_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The business table with one row per business and one spelling per city, stored for the city reports."""
    found = upkeep.clean_businesses(tables.whole(spark, tables_dir, "business"))
    return _stored(found, out_dir or work_dir(spark, "clean-business"))


def nearest_competitors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten nearest open competitors of each open business, stored for its owner's page."""
    found = competitors.nearest_competitors(tables.whole(spark, tables_dir, "business"))
    return _stored(found, out_dir or work_dir(spark, "nearest-competitors"))


def member_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's influence in the friend graph."""
    return influence.member_influence(tables.reviewer(spark, tables_dir))


def erase_members_job(spark: SparkSession, tables_dir: str, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write reviews and members without the members in ``requested`` (``user_id``).

    The tables go to ``<out_dir>/review`` and ``<out_dir>/reviewer``. Returns, for each
    ``table``, the rows ``erased``, those ``changed`` because a friend list lost an id,
    and those ``kept``. An earlier version stays until its owner removes it.
    """
    out_dir = out_dir or work_dir(spark, "erased-members")
    review, reviewer = (tables.whole(spark, tables_dir, name) for name in ("review", "reviewer"))
    members = upkeep.erase_members(reviewer, requested)
    kept = {"review": _stored(upkeep.erase_reviews(review, requested), f"{out_dir}/review").count(),
            "reviewer": _stored(members.drop("changed"), f"{out_dir}/reviewer").count()}
    changed = members.where("changed").count()
    return spark.createDataFrame([("review", review.count() - kept["review"], 0, kept["review"]),
                                  ("reviewer", reviewer.count() - kept["reviewer"], changed, kept["reviewer"])],
                                 "table string, erased bigint, changed bigint, kept bigint")
