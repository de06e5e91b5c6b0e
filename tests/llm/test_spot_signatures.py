"""Spot signatures against plain loops. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from revlens.llm.spot_signatures import COMMON, find_alike, fingerprint, likeness, signatures
from tests.llm.rows import ODD_TEXTS, frame, prose


@pytest.fixture(scope="module")
def drawn(spark) -> set[str]:
    """The words of all texts here that are anchors by their hash."""
    words = {w for t in ALL_TEXTS for w in split(t)}
    return {r["w"] for r in spark.createDataFrame([(w,) for w in words], "w string").where("hash(w) % 4 = 0").collect()}


def split(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower().replace("_", " "))


def chains(text: str | None, drawn: set[str]) -> set[tuple[str, ...]]:
    words = split(text)
    common = set(COMMON.split())
    content = [w for w in words if w not in common]
    found = {tuple(content[i : i + 3]) for i, w in enumerate(content) if w in drawn}
    for i, word in enumerate(words):
        after = [w for w in words[i + 1 :] if w not in common][:2]
        if word in common and after:
            found.add((word, *after))
    return found or {tuple(words[i : i + 3]) for i in range(len(words))}


def spotted(seed: int, n: int = 150) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "und", "is"]) if pick.random() < 0.3 else w for w in prose(seed, n).split())


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


CHANGED = [" ".join(w if random.Random(i * 999 + k).random() > 0.1 else "new" for k, w in enumerate(spotted(i).split()))
           for i in range(10)]
SHORTENED = [" ".join(spotted(i).split()[: 150 - 9 * i]) for i in range(12)]
ALL_TEXTS = [t for t in ODD_TEXTS if t is None or "Σ" not in t] + [spotted(i) for i in range(12)] + CHANGED
ALL_TEXTS += [*SHORTENED, "alone", "eins | zwei | drei | vier"]


def test_likeness_equals_that_of_the_chains(spark, drawn):
    texts = ALL_TEXTS
    rows = frame(spark, texts).select("doc_id", signatures("text").alias("s"))
    pairs = rows.join(rows.select(F.col("doc_id").alias("other"), F.col("s").alias("t")), F.col("doc_id") <= F.col("other"))
    for r in pairs.select("doc_id", "other", "s", likeness("s", "t").alias("near"), likeness("s", "t", 0.5).alias("pruned")).collect():
        expected = jaccard(chains(texts[r["doc_id"]], drawn), chains(texts[r["other"]], drawn))
        assert abs(r["near"] - expected) < 1e-9
        assert len(r["s"]) == len(chains(texts[r["doc_id"]], drawn))
        assert r["pruned"] == r["near"] or (r["pruned"] == 0 and expected < 0.5)


def test_search_finds_all_pairs_above_the_threshold(spark, drawn):
    texts = [*[spotted(i) for i in range(12)], *SHORTENED, spotted(0), "", None, "alone"]
    sets = [chains(t, drawn) for t in texts]
    docs = frame(spark, texts)
    for at_least in (0.3, 0.5, 0.8, 1.0):
        found = {(r["query_id"], r["doc_id"]): r["likeness"] for r in find_alike(docs.where("doc_id % 2 = 0"), docs, at_least).collect()}
        near = {(i, j): jaccard(a, b) for i, a in enumerate(sets) for j, b in enumerate(sets) if i % 2 == 0 and a and b}
        assert found.keys() == {k for k, v in near.items() if v >= at_least}
        assert all(abs(near[k] - v) < 1e-9 for k, v in found.items())


def test_fingerprints_of_equal_and_odd_texts(spark):
    rows = frame(spark, [None, "", " \n", "!!!", "The cat, sat", "the CAT sat", "漢字", "the"]).select(
        fingerprint(signatures("text")).alias("f")).collect()
    found = [r["f"] for r in rows]
    assert found[:4] == [""] * 4 and found[4] == found[5] != "" and found[6] and found[7]
    assert frame(spark, []).select(signatures("text")).count() == 0
