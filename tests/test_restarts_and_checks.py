"""Stream restarts between output and commit, file order, and checks of input and settings."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import ratings, sentiment
from revlens.plans import streams
from revlens.sources.csv_reports import write_csv_report
from revlens.sources.tables import read_json_table, read_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("name", ["stream_class_balance", "stream_recent_positive_reviews",
                                  "stream_checkin_modes"])
def test_restart_after_output_but_before_commit(spark, scratch, name):
    stream, tables = getattr(streams, name), tables_dir("sf0.001")
    first = sorted(map(str, stream(spark, tables, scratch).collect()))
    commits = [f for f in glob.glob(f"{scratch}/**/commits/*", recursive=True)]
    assert commits
    for path in [*commits, *glob.glob(f"{scratch}/**/commits/.*.crc", recursive=True)]:
        os.remove(path)
    assert sorted(map(str, stream(spark, tables, scratch).collect())) == first


def test_a_single_file_is_sorted_whatever_the_partitions(spark, scratch):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("n"), F.lit("x").alias("word")).repartition(7, "n")
    write_csv_report(rows, f"{scratch}/report", order=(("n", False),))
    (path,) = glob.glob(f"{scratch}/report/*.csv")
    with open(path) as file:
        assert [line.split(",")[0] for line in file][1:] == [str(n) for n in range(999, -1, -1)]


def test_als_blocks_can_be_set_and_grow_with_the_cluster(spark, monkeypatch):
    seen = {}

    class Recorder:
        def __init__(self, **settings):
            seen.update(settings)

        def fit(self, rows):
            return None

    monkeypatch.setattr(ratings, "ALS", Recorder)
    train = spark.createDataFrame([("u", "b", 4.0)], "user_id string, business_id string, stars double")
    ratings.train_ratings(train)
    assert seen["numUserBlocks"] == seen["numItemBlocks"] == max(10, spark.sparkContext.defaultParallelism)
    ratings.train_ratings(train, blocks=77)
    assert seen["numUserBlocks"] == seen["numItemBlocks"] == 77


def test_class_balance_of_no_reviews(spark):
    empty = spark.createDataFrame([], "review_id string, stars double")
    assert [tuple(r) for r in sentiment.class_balance(sentiment.label_sentiment(empty)).collect()] == [(None, 0)]


def test_json_tables_with_missing_or_mistyped_columns_are_refused(spark, scratch):
    row = '"business_id": "b", "name": "n", "city": "c", "is_open": 1'
    for name, line, error in [("missing", f'{{{row}, "review_count": 3}}', ValueError),
                              ("mistyped", f'{{{row}, "stars": 4, "review_count": "three"}}', TypeError)]:
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write(line + "\n")
        with pytest.raises(error):
            read_json_table(spark, f"{scratch}/{name}.json", "business")
    with open(f"{scratch}/good.json", "w") as file:
        file.write(f'{{{row}, "stars": 4, "review_count": 3}}\n')
    assert read_json_table(spark, f"{scratch}/good.json", "business").first()["stars"] == 4.0


def test_sparse_json_exports_are_read(spark, scratch):
    with open(f"{scratch}/sparse.json", "w") as file:
        file.write('{"business_id": "b", "date": null}\n\n{"business_id": "c"}\n')
    assert [tuple(r) for r in read_json_table(spark, f"{scratch}/sparse.json", "checkin").collect()] == [("b", None), ("c", None)]
    with open(f"{scratch}/empty.json", "w"):
        pass
    assert read_json_table(spark, f"{scratch}/empty.json", "checkin").count() == 0


def test_a_column_missing_from_the_last_of_many_files_is_refused(spark, scratch):
    business = spark.read.parquet(f"{tables_dir('sf0.001')}/business.parquet")
    business.repartition(5).write.parquet(f"{scratch}/all")
    assert read_table(spark, f"{scratch}/all", "business").count() == business.count()
    for column in ("name", "stars", "review_count"):
        path = f"{scratch}/{column}"
        business.repartition(5).write.parquet(path)
        business.limit(3).drop(column).coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(ValueError, match=column):
            read_table(spark, path, "business")
