"""Approximate word counts and histograms keep their error bounds."""

from __future__ import annotations

import pytest

from revlens.operators import approx, reports
from tests.conftest import tables_dir


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_words_bounds(spark, folder, partitions):
    review = spark.read.parquet(f"{tables_dir(folder)}/review.parquet").repartition(partitions)
    exact = {(r.sentiment, r.word): r["count"] for r in reports.word_counts(review).collect()}
    got = approx.approx_top_words(review).collect()
    for sentiment in ("positive", "negative"):
        true = {w: c for (s, w), c in exact.items() if s == sentiment}
        n = sum(true.values())
        ranked = sorted(true.values(), reverse=True)
        kth = ranked[99] if len(ranked) >= 100 else 0
        listed = {r.word: r["count"] for r in got if r.sentiment == sentiment}
        assert len(listed) <= 100
        for w, c in listed.items():
            assert true[w] - 0.001 * n <= c <= true[w]
            assert true[w] >= kth - 0.001 * n
        for w, c in true.items():
            if c > kth + 0.001 * n:
                assert w in listed
        rows = [r for r in got if r.sentiment == sentiment]
        assert rows == sorted(rows, key=lambda r: (-r["count"], r.word))
