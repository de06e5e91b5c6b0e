"""The nearest open competitors of each business.

Businesses compete within a category. The places of a category are put in order
along a curve that keeps neighbours together, and cut into blocks of equal size.
A place first looks around in its own block, which bounds how far its nearest
competitors can be. Then it meets only the blocks that reach into this circle.
No step compares all businesses of a category or a city with each other, and no
competitor is missed, however far away.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import split_trimmed
from revlens.operators.ordering import global_positions
from revlens.operators.recommendations import ranked

EARTH_KM = 6371.0
#: Places are compared as points on the unit sphere, where neither the poles nor the 180th meridian are special.
AXES = ("x", "y", "z")
PLACE = ["category", "latitude", "longitude"]


def competing(business: DataFrame) -> DataFrame:
    """``business_id, latitude, longitude, stars, categories`` of open businesses with a real position and a category."""
    categories = F.array_distinct(split_trimmed("categories"))
    real = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return (business.where((F.col("is_open") == 1) & real).dropDuplicates(["business_id"])
            .select("business_id", "latitude", "longitude", "stars", categories.alias("categories"))
            .where(F.size("categories") > 0))


def _curve() -> Column:
    """Place on a Z-order curve over latitude and longitude: their leading 16 bits in turns."""
    across = ((F.col("longitude") + 180) / 360 * 65535).cast("bigint")
    up = ((F.col("latitude") + 90) / 180 * 65535).cast("bigint")
    bit = lambda c, i: F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1).cast("bigint")), i)
    return reduce(add, [F.shiftleft(bit(across, i), i) + F.shiftleft(bit(up, i), i + 1) for i in range(16)])


def _points(table: pa.Table) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in AXES])


def _km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances of all points of ``a`` to all of ``b``, rounded half up to three decimals."""
    chord = np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3)))
    return np.floor(2 * EARTH_KM * np.arcsin(np.minimum(chord / 2, 1)) * 1000 + 0.5) / 1000


def nearest_competitors(business: DataFrame, k: int = 10, block_size: int = 500) -> DataFrame:
    """``business_id, rank, competitor_id, km, stars, competitor_stars``: the ``k`` nearest businesses that share a category.

    Distances have three decimals; ties go to the smaller ``competitor_id``.
    """
    businesses = competing(business)
    offers = businesses.select("business_id", "latitude", "longitude", F.explode("categories").alias("category"))
    # Of many businesses at one place, only the first k + 1 by id can ever be among the nearest of anyone.
    first = ranked(offers, PLACE, [F.asc("business_id")], k + 1)
    places = first.groupBy(*PLACE).agg(F.collect_list("business_id").alias("ids"))
    up, across = F.radians("latitude"), F.radians("longitude")
    places = places.select("*", (F.cos(up) * F.cos(across)).alias("x"), (F.cos(up) * F.sin(across)).alias("y"),
                           F.sin(up).alias("z"), _curve().alias("curve"))
    order = [F.asc(c) for c in ("category", "curve", "latitude", "longitude")]
    places = (global_positions(places, order).withColumn("block", F.floor(F.col("position") / block_size))
              .drop("curve", "position"))

    def look_around(block: pa.Table) -> pa.Table:
        # A little more than the distance that k + 1 places of the block don't exceed; 4 is beyond the whole sphere.
        reach = np.full(len(block), 4.0)
        if len(block) > k:
            km = np.partition(_km(_points(block), _points(block)), k, axis=1)[:, k] + 0.002
            reach = np.where(km < EARTH_KM * np.pi, 2 * np.sin(np.minimum(km / EARTH_KM, np.pi) / 2), 4.0)
        return block.append_column("reach", pa.array(reach))

    places = places.groupBy("category", "block").applyInArrow(
        look_around, places.withColumn("reach", F.lit(0.0)).schema).checkpoint()
    blocks = places.groupBy("category", "block").agg(
        F.max("reach").alias("reach"), *[f(c).alias(f"{n}_{c}") for c in AXES for n, f in (("low", F.min), ("high", F.max))])

    def within(low: str, high: str) -> Column:
        """Whether the gap between a box or point and the box of the other block is within reach."""
        gaps = [F.greatest(F.col(f"other.low_{c}") - F.col(high.format(c)), F.col(low.format(c)) - F.col(f"other.high_{c}"), F.lit(0.0))
                for c in AXES]
        return reduce(add, [g * g for g in gaps]) <= F.col("one.reach") * F.col("one.reach")

    same = F.col("one.category") == F.col("other.category")
    near = (blocks.alias("one").join(blocks.alias("other"), same & within("one.low_{}", "one.high_{}"))
            .select("one.category", "one.block", F.struct("other.block", *[f"other.{n}_{c}" for c in AXES for n in ("low", "high")])
                    .alias("other")))
    asking = (places.alias("one").join(near, ["category", "block"]).where(within("one.{}", "one.{}"))
              .select(*PLACE, *AXES, "block", F.col("other.block").alias("other_block")))
    # New columns under the old names: both sides of the meeting come from the same places.
    answering = (places.withColumnRenamed("block", "other_block")
                 .join(near.select("category", "block", F.col("other.block").alias("other_block")), ["category", "other_block"])
                 .select("category", "block", "other_block", *AXES, "ids")
                 .toDF("category", "block", "other_block", *AXES, "ids"))

    def meet(asking: pa.Table, answering: pa.Table) -> pa.Table:
        km = _km(_points(asking), _points(answering)) if len(asking) and len(answering) else np.zeros((0, 0))
        last = min(k, km.shape[1] - 1)
        asker, place = np.nonzero(km <= np.partition(km, last, axis=1)[:, [last]]) if km.size else (np.zeros(0, int),) * 2
        lists = answering.column("ids").combine_chunks().take(pa.array(place))
        counts = np.array(lists.value_lengths(), int)
        asker, km = np.repeat(asker, counts), np.repeat(km[asker, place], counts)
        ids = lists.flatten()
        by_id = np.argsort(np.array(ids.to_pylist(), object), kind="stable")
        best = by_id[np.lexsort((km[by_id], asker[by_id]))]
        best = best[np.arange(len(best)) - np.searchsorted(asker[best], asker[best]) <= k]
        found = asking.select(PLACE).take(pa.array(asker[best]))
        return found.append_column("competitor_id", ids.take(pa.array(best))).append_column("km", pa.array(km[best]))

    pair = ["category", "block", "other_block"]
    found = asking.groupBy(*pair).cogroup(answering.groupBy(*pair)).applyInArrow(
        meet, "category string, latitude double, longitude double, competitor_id string, km double")
    # The nearest of each place, the businesses there included; each of these then leaves out itself.
    nearest = ranked(found, PLACE, [F.asc("km"), F.asc("competitor_id")], k + 1).drop("rank")
    others = (offers.join(nearest, PLACE).where("business_id != competitor_id")
              .select("business_id", "competitor_id", "km").distinct())
    top = ranked(others, "business_id", [F.asc("km"), F.asc("competitor_id")], k)
    stars = businesses.select("business_id", "stars")
    return (top.join(stars, "business_id")
            .join(stars.toDF("competitor_id", "competitor_stars"), "competitor_id")
            .select("business_id", "rank", "competitor_id", "km", "stars", "competitor_stars"))
