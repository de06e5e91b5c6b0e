"""Rating split, id indexes, factor model and metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import ratings as ops
from revlens.plans import ratings as plans
from revlens.plans import sql as plan_sql
from tests.compare import assert_same
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rating_split"])
def test_matches_sql(spark, name, folder):
    assert_same(getattr(plans, name)(spark, tables_dir(folder)), tables_dir(folder), plan_sql.load(name))


def test_index_orders_by_frequency_then_id(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "business_id string")
    got = {r.id: r.idx for r in ops.dense_index(train, "business_id").collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_index_is_dense_across_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = [(f"id{i:04d}",) for i in range(500) for _ in range(1 + i % 7)]
        train = spark.createDataFrame(rows, "user_id string").repartition(5)
        got = ops.dense_index(train, "user_id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r.idx for r in got) == list(range(500))
    counts = {f"id{i:04d}": 1 + i % 7 for i in range(500)}
    expected = sorted(counts, key=lambda k: (-counts[k], k))
    assert [r.id for r in sorted(got, key=lambda r: r.idx)] == expected


def test_fixed_predictor_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "stars double, prediction double")
    m = ops.regression_metrics(df).collect()[0]
    assert m.n == 3 and m.rmse == pytest.approx(0.816497, abs=1e-6) and m.r2 == pytest.approx(0.75)
    flat = spark.createDataFrame([(2.0, 2.5), (2.0, 1.0)], "stars double, prediction double")
    assert ops.regression_metrics(flat).collect()[0].r2 is None


def test_model_laws(spark):
    d = tables_dir("sf0.01")
    train, test = plans._sides(spark, d)
    model, model_dir = plans.fit_and_save(spark, d)
    factors = ops.factor_table(model)
    assert factors.filter(F.exists("factors", lambda x: x < 0)).count() == 0
    assert factors.count() == ops.index_table(model).count()
    mean = train.agg(F.avg("stars")).first()[0]
    fitted_train = ops.regression_metrics(ops.predict_ratings(model, train)).first()
    baseline_train = ops.regression_metrics(train.withColumn("prediction", F.lit(mean))).first()
    assert fitted_train.rmse < baseline_train.rmse
    predicted = ops.predict_ratings(model, test)
    assert predicted.filter(F.col("prediction") < 0).count() == 0
    held_out = ops.regression_metrics(predicted).first()
    baseline = ops.regression_metrics(predicted.withColumn("prediction", F.lit(mean))).first()
    assert held_out.rmse < baseline.rmse
    known = (test.join(train.select("user_id").distinct(), "user_id")
             .join(train.select("business_id").distinct(), "business_id"))
    assert held_out.n == known.count()
    pairs = plans.save_rating_model(spark, d)
    assert pairs.filter(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert pairs.count() == held_out.n
