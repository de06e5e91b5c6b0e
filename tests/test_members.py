"""Recommendations, business history and the stored review table."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import ratings, recommendations
from revlens.operators.history import complaint_words
from revlens.plans import members, tables
from revlens.plans import ratings as rating_plans
from revlens.plans import sql as plan_sql
from revlens.sources.json_lines import import_json_tables
from revlens.sources.models import load_rating_model
from revlens.sources.versions import current_version
from tests.compare import assert_same
from tests.conftest import tables_dir

NAMES = ["user_details_none_as_zero", "business_activity_by_month", "business_complaint_words", "friend_recommendations_job",
         "merge_reviews_job"]


def test_friends_taste_by_hand(spark):
    reviewer = spark.createDataFrame([("a", 0, 0.0, "", "b, c,b,a, ghost"), ("b", 0, 0.0, "", "None"), ("c", 0, 0.0, "", None)],
                                     "user_id string, review_count bigint, average_stars double, yelping_since string, friends string")
    review = spark.createDataFrame([("b", "y", 5.0), ("b", "y", 1.0), ("c", "y", 4.0), ("ghost", "x", 4.0), ("c", "w", 5.0),
                                    ("b", "w", 5.0), ("a", "w", 1.0), ("c", "low", 3.0), ("c", None, 5.0)],
                                   "user_id string, business_id string, stars double")
    found = recommendations.friend_recommendations(reviewer, review).collect()
    assert [tuple(r) for r in found] == [("a", 1, "y", 2), ("a", 2, "x", 1)]


def test_complaints_by_hand(spark):
    review = spark.createDataFrame([("a", 1.0, "Cold soup, cold"), ("a", 2.0, "soup"), ("b", 1.0, "soup queue"), ("b", 5.0, "cold"),
                                    ("b", None, "cold"), ("c", 3.0, "")], "business_id string, stars double, text string")
    found = {(r["business_id"], r["word"]): (r["rank"], r["count"], round(r["expected"], 6)) for r in complaint_words(review).collect()}
    # Six words: cold 2, soup 3, queue 1; business a has four of them.
    assert found == {("a", "cold"): (1, 2, 1.333333), ("b", "queue"): (1, 1, 0.333333)}


@pytest.mark.parametrize("blocks", [(10**6, 10**6), (70, 13)])
def test_unrated_recommendations_equal_the_full_product(spark, blocks):
    rated = ratings.ratings(tables.review(spark, tables_dir("sf0.001")))
    model = ratings.train_ratings(rated, max_iter=2)
    factors = {kind: {r["id"]: np.array(r["factors"], float) for r in ratings.factor_table(model).where(F.col("kind") == kind).collect()}
               for kind in ("user", "business")}
    seen = {(r["user_id"], r["business_id"]) for r in rated.collect()}
    expected = {}
    for user, own in factors["user"].items():
        scores = sorted((-float(own @ f), b) for b, f in factors["business"].items() if (user, b) not in seen)
        expected |= {(user, i + 1): -score for i, (score, _) in enumerate(scores[:10])}
    found = recommendations.recommend_unrated(model, rated, 10, *blocks).collect()
    assert {(r["user_id"], r["rank"]) for r in found} == expected.keys()
    assert all(abs(r["prediction"] - expected[r["user_id"], r["rank"]]) < 1e-6 for r in found)
    listed = [(r["user_id"], r["business_id"]) for r in found]
    assert len(set(listed)) == len(listed) and not seen & set(listed)


def test_best_unrated_breaks_ties_by_place():
    users, items = np.array([[1.0], [0.0]]), np.array([[2.0], [3.0], [2.0], [3.0], [2.0]])
    user, item, score = recommendations.best_unrated(users, items, [np.array([3]), np.arange(4)], 3)
    assert [user.tolist(), item.tolist(), score.tolist()] == [[0, 0, 0, 1], [1, 0, 2, 4], [3.0, 2.0, 2.0, 0.0]]


def test_scores_are_held_for_some_members_at_a_time():
    rng = np.random.default_rng(1)
    users, items, rated = rng.random((200, 10)), rng.random((50_000, 10)), [np.arange(i) for i in range(200)]
    tracemalloc.start()
    user, item, score = recommendations.best_unrated(users, items, rated, 10)
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
    assert user.tolist() == np.repeat(np.arange(200), 10).tolist() and (item >= user).all()
    assert np.allclose(score, (users[user] * items[item]).sum(axis=1))


def test_recommendations_are_replaced(spark, scratch):
    d = tables_dir("sf0.001")
    first = members.recommend_businesses_job(spark, d, scratch)
    rows, version = first.count(), current_version(spark, f"{scratch}/recommendations")
    assert members.recommend_businesses_job(spark, d, scratch).count() == rows > 0
    assert current_version(spark, f"{scratch}/recommendations") != version and os.path.exists(version)
    assert load_rating_model(spark, f"{scratch}/model").user_index.count() == first.select("user_id").distinct().count()


def test_merging_touches_only_months_with_new_reviews(spark, scratch):
    review = tables.review(spark, tables_dir("odd")).cache()
    early = review.where("date < '2023' or date is null")
    late = review.subtract(early)
    new, aside = members.merge_reviews(early, scratch)
    stored = members.merged_reviews(spark, scratch)
    assert new == stored.count() > 0 and aside > 0
    files = set(stored.inputFiles())
    assert members.merge_reviews(early, scratch) == (0, 0)
    assert set(members.merged_reviews(spark, scratch).inputFiles()) == files
    members.merge_reviews(late.unionByName(early.limit(20)), scratch)
    after = members.merged_reviews(spark, scratch)
    assert files < set(after.inputFiles()) and after.count() > new
    assert_same(after, tables_dir("odd"), plan_sql.load("merge_reviews_job"))


def test_imports_check_every_table_before_writing(spark, scratch):
    table = lambda columns: spark.createDataFrame([], columns).schema
    declared = {"a": table("id string, n bigint, x double"), "b": table("id string")}

    def export(name: str, *lines: str) -> str:
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for line in lines))
        return f"{scratch}/{name}"

    # Made-up lines, some damaged on purpose.
    a = export("a", '{"id": "1\\n\\r\u2028", "n": 1, "x": 2}', "", '{"id": "2", "n"', '{"id": null, "x": 1.5}', "[1]", " {} ")
    for bad, error in [('{"id": 3}', TypeError), ('{"other": 3}', ValueError)]:
        with pytest.raises(error):
            import_json_tables(spark, {"a": a, "b": export("b", bad)}, declared, f"{scratch}/out")
        assert not os.path.exists(f"{scratch}/out")
    found = import_json_tables(spark, {"a": a, "b": export("b")}, declared, f"{scratch}/out")
    assert [tuple(r) for r in found.collect()] == [("a", 3, 2), ("b", 0, 0)]
    rows = spark.read.parquet(f"{scratch}/out/a.parquet").collect()
    assert sorted(map(tuple, rows), key=str) == [("1\n\r\u2028", 1, 2.0), (None, None, 1.5), (None, None, None)]
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out/damaged/a").collect()) == ["[1]", '{"id": "2", "n"']


def test_tuning_chooses_one_setting_and_saves_its_model(spark, scratch, caplog):
    d = tables_dir("sf0.001")
    with caplog.at_level("INFO", logger="revlens"):
        rows = rating_plans.tune_rating_model_job(spark, d, scratch).collect()
    assert len(rows) == 6 and len({r["rows"] for r in rows}) == 1 and rows[0]["rows"] > 0
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["rmse"] == min(r["rmse"] for r in rows)
    assert load_rating_model(spark, scratch).als.rank == chosen[0]["rank"]
    assert any("test rmse" in r.getMessage() for r in caplog.records)
