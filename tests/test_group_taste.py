"""Counting of likes in groups of members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from revlens.operators import group_taste


def test_only_the_best_of_each_group_are_handed_on(spark):
    # One member likes 500 businesses and is in all 200 groups: 100,000 pairs of a group and a business.
    liked = spark.range(500).select(F.lit("hub").alias("user_id"), F.format_string("b%03d", "id").alias("business_id"))
    likes = group_taste.Likes.of(liked.unionByName(spark.createDataFrame([("fan", "b499")], liked.schema)))
    groups = spark.range(200).select(F.col("id").cast("string").alias("owner"), F.array(F.lit(0), F.lit(1)).alias("members"),
                                     F.array(F.lit(0)).alias("left_out"))
    found = group_taste.favourites(groups, likes, 10).collect()
    assert len(found) == 200 * 10
    assert {(r["business"], r["common"]) for r in found} == {(499, 2), *((i, 1) for i in range(1, 10))}


def test_rounds_as_spark_does(spark):
    values = [*(a / b for a in range(1, 9) for b in (3, 128, 640, 3200, 16000, 2**15)), 1.0, 0.0000005, 0.0000015, 0.1234565]
    values += np.random.default_rng(3).random(500).tolist()
    frame = spark.createDataFrame([(v,) for v in values], "v double").select("v", F.round("v", 6).alias("r")).collect()
    assert group_taste.rounded(np.array([r["v"] for r in frame])).tolist() == [r["r"] for r in frame]
