"""Removal of repeated passages against a search of every word sequence."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.llm import passages
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, frame, prose


def expected(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def check(docs, window):
    rows = passages.remove_repeats(docs, window).collect()
    assert len(rows) == docs.count()
    for row, want in zip(rows, expected([r["text"] for r in rows], window), strict=True):
        assert (row["n_words"], row["n_removed"], row["kept_words"]) == want
    return sum(r["n_removed"] for r in rows)


@pytest.mark.parametrize("window", [1, 3, 8])
def test_small_collections(spark, window):
    shared = prose(5, 30)
    texts = [*ODD_TEXTS, "a a a a a a a a a a a a", "a b a b a b a b a b x", shared, "x " + shared + " y",
             *[f"{prose(40 + i, i)} {' '.join(shared.split()[i:20 + i])} {prose(i, 9)}" for i in range(12)]]
    texts = [t for t in texts if t is None or len(t) < 9000]
    assert check(frame(spark, texts, doc_id=[None, *[3] * (len(texts) - 1)]).withColumn("n_words", F.lit("clash")), window)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_documents(spark, table):
    assert check(spark.read.parquet(f"{tables_dir(table)}/documents.parquet"), 35)


def test_an_empty_table(spark):
    assert passages.remove_repeats(frame(spark, [])).count() == 0
