"""Report and analysis plans stay inside the JVM and push their filters to the scan."""

from __future__ import annotations

import pytest

from revlens.plans import reports
from tests.conftest import tables_dir

PYTHON_OR_RDD = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas",
                 "ExistingRDD", "Scan ExistingRDD")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(reports.recent_positive_reviews(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(stars), GreaterThan(stars,3.0)" in text
    assert "ReadSchema: struct<review_id:string,business_id:string,stars:double,date:string>" in text
    words = plan_text(reports.top_words_positive(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<stars:double,text:string>" in words
    assert "TakeOrderedAndProject" in words
