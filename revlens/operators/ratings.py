"""Rating prediction: member and business indexes and non-negative matrix factorisation.

Ratings are ``(user_id, business_id, stars)`` triples. Ids are mapped to dense
integers, most frequent in training first (ties by id), with a distributed
ranking: no id list is collected on the driver and no single task sees every id. The factor model is MLlib's ALS with
explicit ratings and non-negative factors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import ALS_MAX_ITER, ALS_RANK, ALS_REG_PARAM, ALS_SEED, SPLIT_SEED
from revlens.functions import split_side
from revlens.operators.ordering import global_positions
from revlens.session import checkpoint_root

KINDS = {"user": "user_id", "business": "business_id"}


def ratings(review: DataFrame) -> DataFrame:
    """Reviews with a member, business and stars, as rating triples; repeats kept."""
    return (review.filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                          & F.col("stars").isNotNull())
            .select("user_id", "business_id", "stars"))


def rating_split(rated: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``side``: a keyed 80/20 assignment on the (member, business) pair."""
    return rated.withColumn("side", split_side(["user_id", "business_id"], seed))


def dense_index(train: DataFrame, column: str) -> DataFrame:
    """``(id, idx)``: distinct values of ``column`` ranked by training rows, descending, ties by id.

    The ranking is a distributed global sort (``ordering.global_positions``),
    so neither the driver nor any single task holds all ids.
    """
    counts = train.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_positions(counts, [F.desc("n"), F.asc("id")], "idx")
    return ranked.select("id", "idx")


@dataclass
class RatingModel:
    """A fitted rating model: the two id indexes and the factor model."""

    user_index: DataFrame
    business_index: DataFrame
    als: ALSModel

    def save(self, path: str) -> None:
        """Write indexes and factors under ``path``, a new folder."""
        self.user_index.write.parquet(f"{path}/user_index")
        self.business_index.write.parquet(f"{path}/business_index")
        self.als.save(f"{path}/als")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RatingModel":
        return RatingModel(spark.read.parquet(f"{path}/user_index"), spark.read.parquet(f"{path}/business_index"),
                           ALSModel.load(f"{path}/als"))


def _indexed(df: DataFrame, model: RatingModel, user_col: str = "uidx", item_col: str = "bidx") -> DataFrame:
    users = model.user_index.select(F.col("id").alias("user_id"), F.col("idx").cast("int").alias(user_col))
    items = model.business_index.select(F.col("id").alias("business_id"), F.col("idx").cast("int").alias(item_col))
    return df.join(users, "user_id").join(items, "business_id")


def train_ratings(train: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_MAX_ITER,
                  reg_param: float = ALS_REG_PARAM, seed: int = ALS_SEED, blocks: int | None = None) -> RatingModel:
    """Index the training ratings and fit explicit, non-negative ALS on them.

    Members and businesses are each dealt over ``blocks`` blocks, by default as
    many as the cluster runs tasks at once (10 at least).
    """
    users, items = dense_index(train, "user_id"), dense_index(train, "business_id")
    partial = RatingModel(users, items, None)
    fitted = _fit(_indexed(train, partial), rank, max_iter, reg_param, seed, blocks)
    return RatingModel(users, items, fitted)


def _fit(indexed: DataFrame, rank: int, max_iter: int, reg_param: float, seed: int, blocks: int | None) -> ALSModel:
    blocks = blocks or max(10, indexed.sparkSession.sparkContext.defaultParallelism)
    return ALS(rank=rank, maxIter=max_iter, regParam=reg_param, nonnegative=True, implicitPrefs=False,
               seed=seed, coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks,
               userCol="uidx", itemCol="bidx", ratingCol="stars").fit(indexed)


def compare_settings(fitting: DataFrame, validation: DataFrame, ranks: tuple[int, ...] = (10, 20),
                     reg_params: tuple[float, ...] = (0.1, 0.2, 0.4)) -> DataFrame:
    """``rank, regularisation, rows, rmse, chosen`` of a model for each setting, fitted on ``fitting``.

    ``rmse`` is over the ``rows`` of ``validation`` whose member and business
    occur in ``fitting``. The lowest is chosen; ties go to the lower rank, then
    to the stronger regularisation. Ids are indexed once for all settings.
    """
    checkpoint_root(fitting.sparkSession)
    index = RatingModel(dense_index(fitting, "user_id"), dense_index(fitting, "business_id"), None)
    known, held_out = _indexed(fitting, index).checkpoint(), _indexed(validation, index).checkpoint()
    tried = []
    for rank in ranks:
        for reg_param in reg_params:
            scored = _fit(known, rank, ALS_MAX_ITER, reg_param, ALS_SEED, None).transform(held_out)
            found = regression_metrics(scored.withColumn("prediction", F.col("prediction").cast("double"))).first()
            tried.append((rank, reg_param, found["n"], found["rmse"]))
    best = min(tried, key=lambda t: (t[3] is None, t[3], t[0], -t[1]))
    return fitting.sparkSession.createDataFrame([(*t, t is best) for t in tried],
                                                "rank int, regularisation double, rows bigint, rmse double, chosen boolean")


def index_table(model: RatingModel) -> DataFrame:
    """``(kind, id, idx)`` for every id seen in training."""
    return (model.user_index.select(F.lit("user").alias("kind"), "id", F.col("idx").cast("bigint"))
            .unionByName(model.business_index.select(F.lit("business").alias("kind"), "id",
                                                     F.col("idx").cast("bigint"))))


def factor_table(model: RatingModel) -> DataFrame:
    """``(kind, id, factors)``: each training id with its factor vector."""
    def side(factors: DataFrame, index: DataFrame, kind: str) -> DataFrame:
        f = factors.select(F.col("id").alias("idx"), F.col("features").alias("factors"))
        return index.join(f, "idx").select(F.lit(kind).alias("kind"), "id", "factors")

    return (side(model.als.userFactors, model.user_index, "user")
            .unionByName(side(model.als.itemFactors, model.business_index, "business")))


def predict_ratings(model: RatingModel, rated: DataFrame, user_col: str = "uidx", item_col: str = "bidx",
                    keep: list[str] | None = None) -> DataFrame:
    """Predicted stars for ratings whose member and business were seen in training.

    Others are dropped by the index joins, never given a default. Predictions
    are the factor dot product as a double, not clipped.
    """
    als = model.als.copy().setUserCol(user_col).setItemCol(item_col)
    scored = als.transform(_indexed(rated, model, user_col, item_col))
    return scored.select("user_id", "business_id", "stars", *(keep or []),
                         F.col("prediction").cast("double").alias("prediction"))


def regression_metrics(predicted: DataFrame, label: str = "stars", prediction: str = "prediction") -> DataFrame:
    """``(n, rmse, r2)`` in one aggregation; r² is null when the labels are constant."""
    e = F.col(prediction) - F.col(label)
    agg = predicted.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.sum(e * e).alias("sse"),
                        (F.var_pop(label) * F.count(F.col(label))).alias("sst"))
    return agg.select("n", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") > 0, F.col("sst")))).alias("r2"))
