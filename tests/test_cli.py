"""The command line runs queries and jobs on a table folder."""

from __future__ import annotations

import os

import pytest

from revlens.__main__ import find_query, main
from tests.conftest import tables_dir


def test_query_to_parquet(spark, scratch):
    out = os.path.join(scratch, "by-open")
    main(["query", "business_count_by_open", tables_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == find_query("business_count_by_open")(spark, tables_dir("sf0.001")).count()


def test_report_job_and_refusal(spark, scratch, capsys):
    out = os.path.join(scratch, "reports")
    main(["report-job", tables_dir("sf0.001"), out, "--as-of", "2024-07-01"])
    assert "businessByReviews" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        main(["report-job", tables_dir("sf0.001"), out])


def test_unknown_query():
    with pytest.raises(SystemExit):
        find_query("no_such_query")
