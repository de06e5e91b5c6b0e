"""Each roll-up query agrees with its SQL statement on the test tables."""

from __future__ import annotations

import pytest

from revlens.plans import insights
from tests.conftest import tables_dir

INSIGHT_QUERIES = [
    "top_cities_by_businesses", "top_cities_by_reviews", "best_rated_cities", "worst_rated_cities",
    "open_closed_share", "top_cities_by_checkins", "open_closed_averages",
    "word_weights_negative", "trending_high_checkins", "trending_high_reviews",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_rollup_reproduces_top_lists(spark, folder):
    """Sorting the roll-up and taking ten gives the city top lists."""
    from pyspark.sql import functions as F
    d = tables_dir(folder)
    roll = insights.city_rollup(spark, d)
    by_reviews = [tuple(r) for r in roll.orderBy(F.desc_nulls_last("review_count"), "city")
                  .select("city", "review_count").limit(10).collect()]
    assert by_reviews == [tuple(r) for r in insights.top_cities_by_reviews(spark, d).collect()]
    best = [r.city for r in roll.orderBy(F.desc_nulls_last("mean_stars"), F.desc_nulls_last("mean_review_count"),
                                         "city").limit(10).collect()]
    assert best == [r.city for r in insights.best_rated_cities(spark, d).collect()]
    worst = [r.city for r in roll.filter(F.col("mean_stars").isNotNull())
             .orderBy("mean_stars", F.desc_nulls_last("mean_review_count"), "city").limit(10).collect()]
    assert worst == [r.city for r in insights.worst_rated_cities(spark, d).collect()]
    by_count = [(r.city, r.businesses) for r in roll.orderBy(F.desc("businesses"), "city").limit(10).collect()]
    named = [(r.city, r["count"]) for r in insights.top_cities_by_businesses(spark, d).collect()
             if r.city not in (None, "")]
    assert by_count[:len(named)] == named[:len(by_count)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peak_time_profile_sums_to_mode_rows(spark, folder):
    from pyspark.sql import functions as F

    from revlens.plans import reports
    d = tables_dir(folder)
    modes = reports.checkin_modes(spark, d)
    profile = insights.peak_time_profile(spark, d)
    sums = {r.unit: r.total for r in profile.groupBy("unit").agg(F.sum("businesses").alias("total")).collect()}
    for unit in ("year", "month", "day", "hour"):
        assert sums[unit] == modes.filter(F.col(unit).isNotNull()).count()
