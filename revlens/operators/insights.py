"""City roll-ups, shares, word weights and trending filters over the reports.

These are the tables behind the exploratory charts. City roll-ups drop null and
empty cities (they carry no name to chart) but otherwise group cities exactly as
stored. Every top-k has a total order, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import list_length

TIME_UNITS = ("year", "month", "day", "hour")


def _named_cities(business: DataFrame) -> DataFrame:
    return business.filter(F.col("city").isNotNull() & (F.col("city") != ""))


def top_cities_by_businesses(by_city: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most business rows, from the count-by-city report; null city last on ties."""
    return by_city.orderBy(F.desc("count"), F.asc_nulls_last("city")).limit(k)


def top_cities_by_reviews(business: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named cities with the largest total listed review count."""
    return (_named_cities(business).groupBy("city").agg(F.sum("review_count").alias("review_count"))
            .orderBy(F.desc_nulls_last("review_count"), F.asc("city")).limit(k))


def city_means(business: DataFrame) -> DataFrame:
    """Per named city: unweighted mean of listed stars and of listed review count."""
    return (_named_cities(business).groupBy("city")
            .agg(F.avg("stars").alias("stars"), F.avg("review_count").alias("review_count")))


def best_rated_cities(business: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean stars, then highest mean review count; cities without stars rank last."""
    return (city_means(business)
            .orderBy(F.desc_nulls_last("stars"), F.desc_nulls_last("review_count"), F.asc("city")).limit(k))


def worst_rated_cities(business: DataFrame, k: int = 10) -> DataFrame:
    """Lowest mean stars, preferring more reviewed cities on ties; cities without stars excluded."""
    return (city_means(business).filter(F.col("stars").isNotNull())
            .orderBy(F.asc("stars"), F.desc_nulls_last("review_count"), F.asc("city")).limit(k))


def open_closed_share(by_open: DataFrame) -> DataFrame:
    """Share of open and closed businesses in percent, half up to one decimal.

    Takes the count-by-open report. Labels come from the ``is_open`` value. The
    percent is computed in decimal arithmetic so that halves round up exactly.
    The total is a window over at most two grouped rows.
    """
    two = by_open.filter(F.col("is_open").isin(0, 1))
    total = F.sum("count").over(Window.partitionBy())
    percent = F.round(F.col("count").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 1)
    return two.select(F.when(F.col("is_open") == 0, "closed").otherwise("open").alias("status"),
                      F.col("count").alias("businesses"), percent.cast("double").alias("percent"))


def top_cities_by_checkins(checkin_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named cities with the most check-ins, over the business-check-in pairs."""
    return (checkin_counts.filter(F.col("city") != "").groupBy("city")
            .agg(F.sum("checkin_count").alias("checkin_count"))
            .orderBy(F.desc("checkin_count"), F.asc("city")).limit(k))


def open_closed_averages(checkin_counts: DataFrame) -> DataFrame:
    """Mean stars, check-ins and listed reviews of open and of closed businesses with check-ins."""
    return (checkin_counts.filter(F.col("is_open").isin(0, 1)).groupBy("is_open")
            .agg(F.avg("stars").alias("stars"), F.avg("checkin_count").alias("checkin_count"),
                 F.avg("review_count").alias("review_count")))


def word_weights(top: DataFrame, k: int = 60) -> DataFrame:
    """The ``k`` leading words with ``weight = count / largest count``, for a word cloud.

    The largest count is a window over the ``k`` kept rows only.
    """
    lead = top.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return lead.select("word", "count",
                       (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"))


def trending_high_checkins(trending: DataFrame, more_than: int = 100) -> DataFrame:
    """City and check-ins of trending rows with more than ``more_than`` recent check-ins."""
    return trending.filter(F.col("checkins") > more_than).select("city", "checkins")


def trending_high_reviews(trending: DataFrame, more_than: int = 100) -> DataFrame:
    """City and positive reviews of trending rows with more than ``more_than`` of them."""
    return trending.filter(F.col("positive_reviews") > more_than).select("city", "positive_reviews")


def peak_time_profile(modes: DataFrame, units: tuple[str, ...] = TIME_UNITS) -> DataFrame:
    """Number of businesses per modal year, month, day of month and hour.

    One row per ``(unit, value)`` with a non-null value; ``businesses`` is a row
    count of the modes table. Unknown units are rejected.
    """
    unknown = [u for u in units if u not in TIME_UNITS]
    if unknown or not units:
        raise ValueError(f"unknown time unit(s) {unknown}; choose from {TIME_UNITS}")
    pairs = ", ".join(f"'{u}', {u}" for u in units)
    long = modes.select(F.expr(f"stack({len(units)}, {pairs}) as (unit, value)"))
    return (long.filter(F.col("value").isNotNull()).groupBy("unit", "value")
            .agg(F.count(F.lit(1)).alias("businesses")))


def city_rollup(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Per named city: businesses, listed reviews, mean stars, mean reviews and check-ins.

    Check-in lengths are summed per business first, so the join adds at most one
    row per business row, and all five measures come from one aggregation over
    the business rows. ``checkin_count`` counts only the business rows that the
    business-check-in report keeps (no null name, flag, count or stars), 0 if none.
    """
    lists = (checkin.filter(F.col("business_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("business_id").agg(F.sum(list_length("date")).alias("listed_checkins")))
    complete = (F.col("name").isNotNull() & F.col("is_open").isNotNull()
                & F.col("review_count").isNotNull() & F.col("stars").isNotNull())
    rows = _named_cities(business).join(lists, "business_id", "left")
    return (rows.groupBy("city")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.sum("review_count").alias("review_count"),
                 F.avg("stars").alias("mean_stars"),
                 F.avg("review_count").alias("mean_review_count"),
                 F.coalesce(F.sum(F.when(complete, F.col("listed_checkins"))), F.lit(0)).cast("bigint")
                 .alias("checkin_count")))
