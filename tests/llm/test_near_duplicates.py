"""Near-duplicate groups against a comparison of every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import near_duplicates, passages
from revlens.llm.components import connected_components
from revlens.llm.words import mix
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, frame, prose


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def check(docs, percent):
    rows = near_duplicates.near_duplicate_groups(docs, percent).collect()
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if sets[a] and sets[b]
             and 100 * min(len(sets[a]), len(sets[b])) >= percent * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    wanted = smallest_reachable(ids, links)
    assert len(rows) == len(ids)
    for r in rows:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), wanted[r["doc_id"]])
        assert r["kept"] == (r["doc_id"] == r["component_id"])
    return len(links)


@pytest.mark.parametrize("blocks", [2_000_000, 700])
def test_chains_of_near_copies(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", blocks)
    texts, pick = [*ODD_TEXTS, "One two three four", "one TWO three\nfour", prose(77).upper()], random.Random(1)
    for group in range(4):
        w = prose(100 + group, 150).split()
        for _ in range(25):
            w[pick.randrange(len(w))] = f"edit{pick.random()}"  # each copy differs from the one before
            texts.append(" ".join(w))
    assert check(frame(spark, texts), 85) > 100


def test_shared_boilerplate_makes_no_clusters(spark, monkeypatch):
    boilerplate, sizes = prose(5, 60), []
    monkeypatch.setattr(near_duplicates, "_confirmed_links", lambda docs, classes, clusters, percent: (
        sizes.append(clusters.count()), clusters.select(F.col("node").alias("a"), F.col("component").alias("b")))[1])
    pages = [boilerplate + " " + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(1500)]
    near_duplicates.near_duplicate_groups(frame(spark, [*pages, pages[7] + " more"]), 80).count()
    assert sizes == [2]


@pytest.mark.parametrize("block", [4, 4096])
def test_large_buckets_are_compared_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
    base = prose(9, 200)
    assert check(frame(spark, [f"{base} n{i} {base} m{i}" for i in range(40)] + [prose(i, 70) for i in range(5)]), 85) > 700


def test_documents(spark):
    assert check(spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet"), 85)


def test_rows_without_id_or_repeated(spark):
    rows = frame(spark, [prose(1), prose(1), prose(1), prose(2), None], doc_id=[5, 5, None, 7, 8])
    kept = near_duplicates.drop_near_duplicates(rows.withColumn("n_shingles", F.lit("clash")))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(5, prose(1)), (7, prose(2)), (8, None)]
    # One id for two different texts, and copies of which none has an id.
    rows = frame(spark, [prose(1), prose(2), prose(3), prose(3), prose(3).replace("river", "lake", 1)], doc_id=[5, 5, None, None, None])
    kept = [r["text"] for r in near_duplicates.drop_near_duplicates(rows).collect()]
    assert len(kept) == 3 and {prose(1), prose(2)} < {*kept}
    rows = frame(spark, [prose(1), prose(1), prose(1).replace("river", "lake", 1), prose(2)], doc_id=[5, 4, 9, 7])
    assert sorted(r["doc_id"] for r in near_duplicates.drop_near_duplicates(rows).collect()) == [4, 7]
    assert near_duplicates.near_duplicate_groups(frame(spark, [])).count() == 0


def test_one_copy_survives_the_removal_of_repeated_passages(spark):
    rows = frame(spark, [prose(1), prose(1), prose(2), prose(2), prose(3)], doc_id=[5, 5, None, None, 7])
    left = passages.remove_repeats(near_duplicates.drop_near_duplicates(rows)).collect()
    assert sorted((r["text"], r["n_removed"]) for r in left) == sorted((prose(i), 0) for i in (1, 2, 3))


def test_signatures_estimate_similarity():
    pool = mix(np.arange(3000, dtype=np.uint64))
    for size, common in ((3, 2), (40, 30), (1500, 1200)):
        agree = []
        for k in range(60):
            own = mix(pool + np.uint64(k))
            a, b = own[:size], own[size - common : 2 * size - common]
            found = near_duplicates.signatures(np.concatenate([a, b]), np.array([0, size, 2 * size]))
            agree.append((found[0] == found[1]).mean())
        assert np.mean(agree) == pytest.approx(common / (2 * size - common), abs=0.05)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(40)] + [(200, 201), (201, 200), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}
