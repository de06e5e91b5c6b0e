"""Review sentiment: labels, features and a TF-IDF logistic-regression classifier.

The classifier is an MLlib ``Pipeline``: null text becomes empty text, a regex
tokenizer lower-cases and splits on every run of characters other than ASCII
letters and digits (keeping tokens of four or more characters), optional stop
words are removed, tokens are hashed into 5,000 buckets, weighted by inverse
document frequency (buckets in fewer than five training documents weigh 0), and
a logistic regression (intercept, standardised features, no regularisation, at
most 80 iterations) scores the result. The fitted pipeline saves and loads as
one folder, from tokenizer to weights.

The feature tables (hashed counts, document frequencies, TF-IDF values) are also
available as long DataFrames computed with the same tokenizer and hash, for
inspection and for checks against the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import LR_MAX_ITER, MIN_DOC_FREQ, MIN_TOKEN_LENGTH, NUM_FEATURES, POSITIVE_ABOVE, SPLIT_SEED
from revlens.functions import split_side
from revlens.operators.ordering import running_sums

TOKEN_SPLIT = r"[\W_]+"


def positive_label(stars: str = "stars", above: float = POSITIVE_ABOVE):
    """Column: 1.0 when rated above the cut-off, else 0.0 (null stars give 0.0)."""
    return F.when(F.col(stars) > above, F.lit(1.0)).otherwise(F.lit(0.0))


def label_sentiment(review: DataFrame) -> DataFrame:
    """``(review_id, stars, positive)`` for every review row."""
    return review.select("review_id", "stars", positive_label().alias("positive"))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Review count per label plus a total row with a null label; for no reviews, a total of 0."""
    return with_total(labelled.groupBy("positive").agg(F.count(F.lit(1)).alias("count")))


def with_total(counts: DataFrame) -> DataFrame:
    """Counts per label plus a total row with a null label."""
    total = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    return counts.unionByName(counts.agg(F.lit(None).cast("double").alias("positive"), total.alias("count")))


def sentiment_split(review: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """``(review_id, side)``: a keyed 80/20 train/test assignment that repeats always share."""
    return review.select("review_id", split_side(["review_id"], seed).alias("side"))


def with_side(review: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return review.withColumn("side", split_side(["review_id"], seed))

# ---------------------------------------------------------------- pipeline stages


def _prepare() -> SQLTransformer:
    return SQLTransformer(statement=(
        "SELECT *, coalesce(text, '') AS review_text, "
        f"CASE WHEN stars > {POSITIVE_ABOVE} THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS positive "
        "FROM __THIS__"))


def _tokenizer(min_length: int = MIN_TOKEN_LENGTH) -> RegexTokenizer:
    return RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=TOKEN_SPLIT, gaps=True,
                          toLowercase=True, minTokenLength=min_length)


def _hasher(input_col: str = "tokens", num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol="tf", numFeatures=num_features)


def sentiment_pipeline(use_stop_words: bool = False, num_features: int = NUM_FEATURES,
                       min_doc_freq: int = MIN_DOC_FREQ, max_iter: int = LR_MAX_ITER) -> Pipeline:
    """The unfitted classifier pipeline. Stop-word removal only feeds the hash when asked."""
    stages = [_prepare(), _tokenizer()]
    if use_stop_words:
        stages.append(StopWordsRemover(inputCol="tokens", outputCol="filtered"))
    stages += [_hasher("filtered" if use_stop_words else "tokens", num_features),
               IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
               LogisticRegression(featuresCol="features", labelCol="positive", maxIter=max_iter,
                                  regParam=0.0, fitIntercept=True, standardization=True)]
    return Pipeline(stages=stages)


def train_sentiment(train: DataFrame, **options) -> PipelineModel:
    """Fit the classifier on training reviews (needs ``text`` and ``stars``)."""
    return sentiment_pipeline(**options).fit(train)


def model_weights(model: PipelineModel) -> list[tuple[int | None, float]]:
    """``(bucket, weight)`` pairs of a fitted classifier; bucket ``None`` is the intercept.

    The vector has one entry per hash bucket, so its size is fixed by the
    model, not by the data.
    """
    lr = model.stages[-1]
    weights = [(i, float(w)) for i, w in enumerate(lr.coefficients.toArray())]
    return weights + [(None, float(lr.intercept))]


def predict_sentiment(model: PipelineModel, reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(review_id, positive, probability, prediction)``: probability of positive, cut at 0.5.

    Columns named in ``keep`` are carried through from the input.
    """
    scored = model.transform(reviews)
    probability = vector_to_array("probability")[1]
    return scored.select("review_id", *(keep or []), "positive", probability.alias("probability"),
                         F.when(probability > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))

# ---------------------------------------------------------------- feature tables


def tokenize_reviews(review: DataFrame) -> DataFrame:
    """``(review_id, tokens)`` exactly as the classifier sees them."""
    return _tokenizer().transform(_prepare().transform(review)).select("review_id", "tokens")


def remove_stop_words(tokens: DataFrame) -> DataFrame:
    """Adds ``filtered``: tokens without the default English stop words (case-insensitive)."""
    return StopWordsRemover(inputCol="tokens", outputCol="filtered", caseSensitive=False).transform(tokens)


def hashed_term_counts(tokens: DataFrame, num_features: int = NUM_FEATURES, keep: list[str] | None = None) -> DataFrame:
    """One row per (review row, hash bucket) with its token count, from the classifier's hash.

    The stored form of the hashed vector lists its nonzero buckets, which are
    exploded without ever building a dense array.
    """
    keep = keep or ["review_id"]
    hashed = _hasher("tokens", num_features).transform(tokens)
    entries = hashed.select(*keep, F.unwrap_udt("tf").alias("v")).select(
        *keep, F.explode(F.arrays_zip(F.col("v.indices").alias("bucket"), F.col("v.values").alias("count"))).alias("e"))
    return entries.select(*keep, F.col("e.bucket").alias("bucket"), F.col("e.count").alias("count"))


def tf_idf_weights(train_counts: DataFrame, documents: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(bucket, doc_freq, idf)`` over training documents.

    ``idf = ln((n + 1) / (doc_freq + 1))`` with ``n`` the training document
    count (a scalar subquery), and 0 below ``min_doc_freq`` documents.
    At most one row per hash bucket.
    """
    n = documents.select(F.count(F.lit(1))).scalar()
    df = train_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.when(F.col("doc_freq") >= min_doc_freq, F.log((n + 1) / (F.col("doc_freq") + 1))).otherwise(F.lit(0.0))
    return df.select(F.col("bucket").cast("int").alias("bucket"), "doc_freq", idf.alias("idf"))


def tf_idf_features(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """``(review_id, bucket, value = count * idf)``; buckets without a training weight get 0.

    The weight table has at most one row per hash bucket (5,000), a fixed bound,
    so it is broadcast.
    """
    w = F.broadcast(weights.select("bucket", "idf"))
    return (counts.join(w, "bucket", "left")
            .select("review_id", "bucket", (F.col("count") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("value")))

# ---------------------------------------------------------------- evaluation


def precision_recall_by_threshold(scored: DataFrame, score: str = "prediction", label: str = "positive",
                                  digits: int | None = None) -> DataFrame:
    """Precision and recall of ``score >= t`` for every distinct score ``t``, highest first.

    Rows are first reduced to one per distinct score (``digits`` rounds scores
    such as probabilities). The running counts over the scores in descending
    order are distributed prefix sums, so even one row per review never meets
    in a single task. The last running count is the number of positives, so the
    rows are scored once.
    """
    s = F.col(score) if digits is None else F.round(F.col(score), digits)
    per_score = scored.groupBy(s.cast("double").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("tp"))
    running = running_sums(per_score, [F.desc("threshold")], ["n", "tp"])
    positives = running.select(F.max("tp_running")).scalar()
    return (running.select("threshold", (F.col("tp_running") / F.col("n_running")).alias("precision"),
                           F.try_divide(F.col("tp_running"), positives).cast("double").alias("recall"))
            .orderBy(F.desc("threshold")))


def baseline_accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy next to the majority-class rate: ``(n, positives, baseline, accuracy)``."""
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.col("positive") == 1.0, 1).otherwise(0)).cast("bigint").alias("positives"),
                     F.avg(F.when(F.col("prediction") == F.col("positive"), 1.0).otherwise(0.0)).alias("accuracy"))
    return agg.select("n", "positives",
                      F.try_divide(F.greatest("positives", F.col("n") - F.col("positives")), F.col("n"))
                      .cast("double").alias("baseline"), "accuracy")
