"""Periodic runs against a search that tries every period. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from revlens.llm.periodic_runs import collapse_runs
from tests.llm.rows import ODD_TEXTS, frame


def runs_of(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """Every period's longest stretches, except those that a divisor of the period explains."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_texts(seed: int) -> list[str]:
    pick = random.Random(seed)
    texts = []
    for _ in range(400):
        words = [pick.choice("abc"[: pick.randint(1, 3)]) for _ in range(pick.randint(0, 60))]
        if words and pick.random() < 0.6:
            at = pick.randrange(len(words))
            words[at:at] = words[at : at + pick.randint(1, 12)] * pick.randint(2, 9)
        texts.append(" ".join(words))
    return texts


def check(spark, texts, min_length):
    rows = collapse_runs(frame(spark, texts), min_length).collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_of(words, min_length)
        assert [tuple(r) for r in row["runs"]] == expected, text
        assert row["collapsed"] == collapsed(words, expected)


def test_runs_equal_a_search_over_all_periods(spark):
    check(spark, random_texts(1), 12)
    check(spark, random_texts(2), 2)
    check(spark, random_texts(3), 5)


def test_odd_and_very_long_texts(spark):
    check(spark, ODD_TEXTS[:-1], 12)
    words = [f"w{i}" for i in range(5000)] * 90 + ["end"] + ["x"] * 300_000
    row = collapse_runs(frame(spark, [" ".join(words), None])).collect()[0]
    assert [tuple(r) for r in row["runs"]] == [(0, 450_000, 5000), (450_001, 300_000, 1)]
    assert row["collapsed"] == " ".join([*words[:5000], "end", "x"])


def test_empty_tables_and_columns_of_the_same_names(spark):
    assert collapse_runs(frame(spark, [])).count() == 0
    docs = frame(spark, ["a b " * 6]).withColumns({"runs": F.lit(1), "words": F.lit("mine"), "start": F.lit(5)})
    row = collapse_runs(docs).first()
    assert (row["words"], row["start"], row["collapsed"]) == ("mine", 5, "a b")
