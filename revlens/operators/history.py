"""What owners see of their business: activity by month, and the words that complaints are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import POSITIVE_ABOVE
from revlens.functions import ENGLISH_STOP_WORDS, calendar_time, review_words
from revlens.operators.parsing import checkin_entries
from revlens.operators.recommendations import ranked

#: Copies of each total that the rows of one business, or of one word, are dealt over.
SPREAD = 16


def activity_by_month(review: DataFrame, checkin: DataFrame) -> DataFrame:
    """``business_id, month, reviews, positive_reviews, mean_stars, checkins`` per calendar month with any activity.

    Both histories are brought to one form and counted together, without joining them.
    """
    month = lambda time: F.trunc(time.cast("date"), "month").alias("month")
    dated = (review.select("business_id", "stars", calendar_time("date").alias("time"))
             .where("business_id is not null and time is not null")
             .select("business_id", month(F.col("time")), "stars", F.lit(True).alias("is_review")))
    visits = checkin_entries(checkin).select("business_id", month(F.col("checkin_time")), F.lit(None).cast("double").alias("stars"),
                                             F.lit(False).alias("is_review"))
    return dated.unionByName(visits).groupBy("business_id", "month").agg(
        F.count_if("is_review").alias("reviews"), F.count_if(F.col("stars") > POSITIVE_ABOVE).alias("positive_reviews"),
        F.avg("stars").alias("mean_stars"), F.count_if(~F.col("is_review")).alias("checkins"))


def _with_total(counts: DataFrame, totals: DataFrame, key: str, by: str) -> DataFrame:
    """``counts`` joined with the total of its ``key``; rows of one key are dealt over ``SPREAD`` tasks by ``by``."""
    copies = totals.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return counts.withColumn("_part", F.pmod(F.hash(by), F.lit(SPREAD))).join(copies, [key, "_part"]).drop("_part")


def complaint_words(review: DataFrame, k: int = 10) -> DataFrame:
    """``business_id, rank, word, count, expected, weight``: words that set a business's negative reviews apart.

    ``expected`` is the count if the business's reviews used the word as often
    as all negative reviews do; ``weight`` is ``count * ln(count / expected)``.
    """
    negative = review.where((F.col("stars") <= POSITIVE_ABOVE) & F.col("business_id").isNotNull() & F.col("text").isNotNull())
    words = negative.select("business_id", F.explode(review_words("text", keep_empty=False)).alias("word"))
    counts = (words.groupBy("business_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count"))
              .where(~F.col("word").isin(*ENGLISH_STOP_WORDS)))
    total = lambda key, name: counts.groupBy(key).agg(F.sum("count").alias(name))
    by_word = total("word", "of_word")
    joined = _with_total(_with_total(counts, total("business_id", "of_business"), "business_id", "word"), by_word, "word", "business_id")
    everything: Column = by_word.agg(F.sum("of_word")).scalar()
    scored = joined.withColumn("expected", F.col("of_business").cast("double") * F.col("of_word") / everything)
    scored = scored.withColumn("weight", F.round(F.col("count") * F.ln(F.col("count") / F.col("expected")), 6)).where("weight > 0")
    return ranked(scored, "business_id", [F.desc("weight"), F.asc("word")], k).select(
        "business_id", "rank", "word", "count", "expected", "weight")
