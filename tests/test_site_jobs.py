"""Clean businesses, deletion requests, influence, similar businesses and competitors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import competitors, influence, recommendations, upkeep
from revlens.plans import members, tables
from revlens.plans import sql as plan_sql
from revlens.sources.versions import current_version
from tests.compare import assert_same
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["clean_business_job", "similar_businesses_job", "nearest_competitors_job"])
def test_matches_sql(spark, name, folder):
    d = tables_dir(folder)
    assert assert_same(getattr(members, name)(spark, d), d, plan_sql.load(name)) > 0


def test_cleaning_again_changes_nothing(spark):
    once = upkeep.clean_businesses(tables.whole(spark, tables_dir("odd"), "business"))
    twice = upkeep.clean_businesses(once.unionByName(once))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_spellings_by_hand(spark):
    rows = [("a", "Oslo"), ("a", "Oslo"), ("b", " OSLO\t"), ("c", "OSLO"), ("d", "Bergen"), ("e", "bergen"), ("f", " "), ("g", None)]
    found = upkeep.clean_businesses(spark.createDataFrame(rows, "business_id string, city string")).collect()
    assert {tuple(r) for r in found} == {("a", "OSLO"), ("b", "OSLO"), ("c", "OSLO"), ("d", "Bergen"), ("e", "Bergen"), ("f", None), ("g", None)}


def test_deletion_requests_by_hand(spark, scratch):
    requested = spark.createDataFrame([("x",), ("y",), ("x",), ("nobody",)], "user_id string")
    reviewer = spark.createDataFrame([("a", "b,x, b,c"), ("b", "x,y"), ("c", "None"), ("d", None), ("e", "b,,c,"), ("x", "a"), ("f", "X")],
                                     "user_id string, friends string")
    once = upkeep.erase_members(reviewer, requested)
    assert {tuple(r) for r in once.collect()} == {
        ("a", "b, b, c", True), ("b", "None", True), ("c", "None", False), ("d", None, False), ("e", "b,,c,", False), ("f", "X", False)}
    assert upkeep.erase_members(once.drop("changed"), requested).where("changed").count() == 0


def test_written_tables_hold_no_requested_member(spark, scratch):
    d = tables_dir("odd")
    requested = tables.reviewer(spark, d).select("user_id").where("user_id like '%A'")
    counts = {r["table"]: r for r in members.erase_members_job(spark, d, requested, scratch).collect()}
    for name in ("review", "reviewer"):
        before, after = tables.whole(spark, d, name), spark.read.parquet(current_version(spark, f"{scratch}/{name}"))
        assert after.schema == before.schema
        assert after.join(requested, "user_id", "left_semi").count() == 0 < counts[name]["erased"]
        assert after.count() == counts[name]["kept"] == before.count() - counts[name]["erased"]
    ids = {r["user_id"] for r in requested.collect()}
    left = {f.strip() for r in after.where("friends is not null").collect() for f in r["friends"].split(",")}
    assert counts["reviewer"]["changed"] > 0 and not ids & left


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_influence_solves_its_equation(spark, folder):
    reviewer = tables.reviewer(spark, tables_dir(folder))
    rows = reviewer.collect()
    place, n = {r["user_id"]: i for i, r in enumerate(rows)}, len(rows)
    links = np.zeros((n, n))
    for r in rows:
        for friend in (r["friends"] or "").split(","):
            if place.get(friend.strip(), place[r["user_id"]]) != place[r["user_id"]]:
                links[place[friend.strip()], place[r["user_id"]]] = 1
    out = links.sum(axis=0)
    passed = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15))
    found = influence.member_influence(reviewer).collect()
    assert len(found) == n
    for r in found:
        assert r["listed_by"] == links[place[r["user_id"]]].sum()
        assert abs(r["influence"] / exact[place[r["user_id"]]] - 1) < 5e-4


def test_rounds_of_influence_carry_no_ids(spark):
    # Made-up ids of 3,200 random digits: a round that stored them would write 300 KB or more.
    name = lambda i: F.concat(*[F.sha2(F.concat(F.lit(f"{j} "), i.cast("string")), 256) for j in range(50)])
    reviewer = spark.range(200).select(name(F.col("id")).alias("user_id"), F.lit(1).alias("review_count"), F.lit(1.0).alias("average_stars"),
                                       F.lit("").alias("yelping_since"), name(F.col("id") * F.col("id") % 7).alias("friends"))
    stored = lambda: sum(os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for f in files)
    before = stored()
    assert influence.member_influence(reviewer).count() == 200
    assert stored() - before < 2e6


def test_influence_of_nobody(spark):
    assert influence.member_influence(tables.reviewer(spark, tables_dir("sf0.001")).limit(0)).count() == 0


def test_very_active_members_are_divided(spark):
    review = tables.review(spark, tables_dir("sf0.01"))
    whole, divided = (sorted(map(tuple, recommendations.similar_businesses(review, part_size=n).collect())) for n in (10**6, 3))
    assert whole == divided


def test_competitors_across_meridian_pole_and_one_place(spark):
    rng = np.random.default_rng(5)
    # Two thirds of the businesses share one place; others lie around the 180th meridian and a pole.
    rows = [(f"s{i:03d}", 10.0, 20.0, "food, bar" if i % 3 else "food") for i in range(200)]
    rows += [(f"m{i:03d}", float(rng.uniform(-1, 1)), float(rng.choice([-1, 1]) * rng.uniform(179, 180)), "food") for i in range(60)]
    rows += [(f"p{i:03d}", float(rng.uniform(89, 90)), float(rng.uniform(-180, 180)), "bar") for i in range(40)]
    rows += [("alone", 0.0, 0.0, "museum"), ("nowhere", 91.0, 0.0, "food"), ("plain", 1.0, 1.0, " , ")]
    frame = spark.createDataFrame([(i, a, o, 4.0, 1, c) for i, a, o, c in rows],
                                  "business_id string, latitude double, longitude double, stars double, is_open bigint, categories string")
    found = {}
    for r in competitors.nearest_competitors(frame, k=5, block_size=8).collect():
        found.setdefault(r["business_id"], {})[r["rank"]] = (r["km"], r["competitor_id"])
    known = [(i, np.radians(a), np.radians(o), {x.strip() for x in c.split(",")}) for i, a, o, c in rows[:-2]]
    for i, a, o, c in known:
        near = []
        for j, b, p, d in known:
            if i != j and c & d:
                h = np.sin((a - b) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((o - p) / 2) ** 2
                near.append((np.floor(2 * 6371 * np.arcsin(min(1, np.sqrt(h))) * 1000 + 0.5) / 1000, j))
        assert [found.get(i, {}).get(n + 1) for n in range(min(5, len(near)))] == sorted(near)[:5]
    assert not {"alone", "nowhere", "plain"} & set(found)
