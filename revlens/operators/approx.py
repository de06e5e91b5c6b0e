"""Approximate word frequencies with a bounded error, for very large review sets.

Exact word counts shuffle one row per distinct word per task, and the long tail
of rare words (typos, numbers, names) dominates that shuffle at scale. Here each
task counts its own words and keeps only those whose local count exceeds
``error`` times the task's own word total for that sentiment; everything else is
dropped before the shuffle. A word loses at most ``error * N_task`` per task,
so its summed count ``c'`` satisfies ``c - error * N <= c' <= c`` with ``N``
the sentiment's total word occurrences, and each task sends at most
``1 / error`` words per sentiment. The top of the pruned counts therefore
contains every word whose true count beats the k-th largest by more than
``error * N``, and no word whose true count falls below it by more.

Words are extracted and stop words removed in Spark; only the per-task
counting runs in pandas, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import ENGLISH_STOP_WORDS, review_words, sentiment_of

DEFAULT_ERROR = 0.001
_COMPACT_EVERY = 64


def _local_heavy_hitters(error: float):
    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.Series] = []
        for i, pdf in enumerate(batches, 1):
            parts.append(pdf.groupby(["sentiment", "word"], sort=False).size())
            if i % _COMPACT_EVERY == 0:
                parts = [pd.concat(parts).groupby(level=[0, 1], sort=False).sum()]
        if not parts:
            return
        counts = pd.concat(parts).groupby(level=[0, 1], sort=False).sum()
        totals = counts.groupby(level=0).sum()
        limit = counts.index.get_level_values(0).map(totals).to_numpy() * error
        kept = counts[counts.to_numpy() > limit]
        yield kept.rename("count").reset_index().astype({"count": "int64"})
    return prune


def approx_word_counts(review: DataFrame, error: float = DEFAULT_ERROR) -> DataFrame:
    """``(sentiment, word, count)`` with each count at most ``error * N`` below the truth."""
    words = (review.filter(F.col("text").isNotNull() & F.col("stars").isNotNull())
             .select(sentiment_of("stars").alias("sentiment"), F.explode(review_words("text")).alias("word"))
             .select("sentiment", F.lower("word").alias("word"))
             .filter(~F.col("word").isin(*ENGLISH_STOP_WORDS)))
    local = words.mapInPandas(_local_heavy_hitters(error), "sentiment string, word string, count bigint")
    return local.groupBy("sentiment", "word").agg(F.sum("count").cast("bigint").alias("count"))


def approx_top_words(review: DataFrame, k: int = 100, error: float = DEFAULT_ERROR) -> DataFrame:
    """Up to ``k`` leading words per sentiment by approximate count, ties by word."""
    counts = approx_word_counts(review, error)
    tops = [counts.filter(F.col("sentiment") == s).orderBy(F.desc("count"), F.asc("word")).limit(k)
            for s in ("positive", "negative")]
    return tops[0].unionByName(tops[1])
