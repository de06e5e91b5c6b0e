"""Quality rules, license scans and source mixing, each against a plain version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.llm import licenses, mixing, quality
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, frame, prose

BLANKS = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    text, w = text or "", words(text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if words(line):
            duplicates += line in seen
            seen.add(line)
    triples = Counter(zip(w, w[1:], w[2:], strict=False))
    covered = {i + k for i in range(len(w) - 2) if triples[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), duplicates, len(covered))


def documents(spark, name):
    return spark.read.parquet(f"{tables_dir(name)}/documents.parquet")


@pytest.mark.parametrize("table", [None, "odd"])
def test_text_measures(spark, table):
    docs = documents(spark, table) if table else frame(spark, [*ODD_TEXTS, "a b a b a b a", "  lead a b c lead a b c"])
    for row in quality.judge_texts(docs.withColumn("n_words", F.lit("clash"))).collect():
        expected = measures(row["text"])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert row["base_failed"] == failed
        assert not (failed and row["kept"])


def test_quality_rules_keep_clean_documents_and_reject_junk(spark):
    docs = documents(spark, "sf0.1").join(spark.read.parquet(tables_dir("sf0.1") + "/labels.parquet"), "doc_id")
    judged = quality.judge_texts(docs).where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(judged.collect())
    assert share[1] > 0.97
    assert share[0] < 0.5


def test_thresholds_follow_the_group(spark):
    symbols = [" ".join(f"w{i}x{j}#" for j in range(60)) for i in range(20)]
    rows = frame(spark, [*symbols, *[prose(i) for i in range(20)], symbols[0]],
                 source=["code"] * 20 + ["news"] * 21, lang=["en"] * 20 + [None] * 21)
    kept = [r["kept"] for r in quality.judge_texts(rows).orderBy("doc_id").collect()]
    assert kept == [True] * 40 + [False]


def test_junk_does_not_set_its_own_limit(spark):
    # Made-up junk: alone in its source, and two fifths of a source.
    junk = [" ".join(f"w{i}x{j}#" for j in range(60)) for i in range(9)]
    rows = frame(spark, [*junk, *[prose(i) for i in range(42)]], lang=["en"] * 51,
                 source=["lone", *["hot"] * 8, *["hot"] * 12, *["news"] * 30])
    kept = [r["kept"] for r in quality.judge_texts(rows).orderBy("doc_id").collect()]
    assert kept == [False] * 9 + [True] * 42


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_junk_in_small_groups(spark, table):
    docs = documents(spark, table).join(spark.read.parquet(tables_dir(table) + "/labels.parquet"), "doc_id")
    judged = quality.judge_texts(docs).where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(judged.collect())
    assert share[1] > 0.97
    assert share[0] == 0


def test_quality_of_an_empty_table(spark):
    assert quality.judge_texts(frame(spark, [])).count() == 0


def license_places(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
              if w[i : i + len(phrase.split())] == phrase.split()]
    return w, places


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_license_phrases(spark, table):
    extra = frame(spark, [*ODD_TEXTS, "MIT", "LICENSE mit License, GNU general-public LICENSE.", "cc by cc by"])
    found = 0
    for row in licenses.scan_licenses(documents(spark, table).unionByName(extra)).collect():
        w, places = license_places(row["text"])
        assert (row["n_words"], row["n_base"]) == (len(w), len(places))
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")}
        found += len(places)
    assert found > 0


def test_license_notices_equal_a_count_of_every_block(spark):
    notices = list(licenses.TEMPLATES)
    texts = [None, ""]
    for i in range(150):
        w = notices[i % len(notices)].split()
        gone = {(i * 7 + k * 5) % len(w) for k in range(i % 7)}
        texts.append(prose(i, i) + " " + " ".join(x for k, x in enumerate(w) if k not in gone) + " " + prose(i + 1, 30))
    rows = licenses.scan_licenses(frame(spark, texts), {"mit license": "mit"}).collect()
    matched = 0
    for row in rows:
        w, expected = license_places(row["text"])[0], set()
        for notice, label in licenses.TEMPLATES.items():
            template, size = set(notice.split()), len(notice.split())
            telling = {"nc", "noncommercial", "noderivatives", "sharealike", "lesser", "affero", "apache", "elastic"} & template
            barred = {"gpl": {"lesser", "affero"}, "cc-by": {"noncommercial", "noderivatives", "sharealike"},
                      "cc-by-nc": {"noderivatives", "sharealike"}, "cc-by-nd": {"noncommercial"},
                      "cc-by-sa": {"noncommercial"}}.get(label, set()) if "nc" not in template else set()
            blocks = [{*w[max(0, k) : k + 2 * size]} for k in range(-size, len(w), size)]
            if any(len(template & block) >= 0.8 * len(template) and telling <= block and not barred & block for block in blocks):
                expected.add(label)
        assert {*row["labels"].split(",")} - {""} == expected
        matched += bool(expected)
    assert 50 < matched < 152


def test_free_licenses_are_not_called_non_commercial(spark):
    texts = ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC-BY-NC"]
    rows = licenses.scan_licenses(frame(spark, [f"{prose(1)} {t}. {prose(2)}" for t in texts])).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["cc-by", "cc-by", "cc-by,cc-by-nc", "cc-by"]


@pytest.mark.parametrize("notice, label", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "cc-by-nc-nd"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License", "agpl"),
    ("Licensed under the Elastic License 2.0; you may not use this file except in compliance with the Elastic License 2.0.", "elastic"),
    ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
     "the License.", "apache")])
def test_notices_of_similar_licenses(spark, notice, label):
    rows = licenses.scan_licenses(frame(spark, [f"{prose(i, n)} {notice} {prose(i + 1)}" for i, n in enumerate((0, 7, 100))])).collect()
    assert {r["labels"] for r in rows} == {label}


def targets(sizes):
    """Shares by weight, with the excess over twice a source's size shared again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


@pytest.mark.parametrize("table", [None, "odd", "sf0.01"])
def test_mixing_meets_the_targets(spark, table):
    docs = documents(spark, table) if table else frame(
        spark, [*ODD_TEXTS, *[prose(i, 10 * i) for i in range(30)], *[prose(9)] * 6],
        source=[None, "ä", "z", "b"] * 12 + ["same", "same"], doc_id=[*range(44), *[7] * 6])
    rows = mixing.mix_sources(docs.withColumn("target", F.lit("clash"))).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row["size"] == len(words(row["text"]))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
    expected = targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(expected[row["source"]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 7  # repeated rows share what is due, rounded down
    again = mixing.mix_sources(docs.repartition(5))
    assert sorted((r["doc_id"] or -1, r["taken"]) for r in again.collect()) == sorted((r["doc_id"] or -1, r["taken"]) for r in rows)


def test_the_mix_has_whole_documents_closest_to_the_words_it_takes(spark):
    docs = documents(spark, "sf0.01")
    mixed = mixing.mix_sources(docs)
    rows = mixing.repeat_documents(mixed)
    assert rows.schema.names == docs.schema.names
    texts = {r["doc_id"]: r for r in docs.collect()}
    times = Counter()
    for row in rows.collect():
        assert row == texts[row["doc_id"]]
        times[row["doc_id"]] += 1
    partly = 0
    for row in mixed.where("size > 0").collect():
        assert abs(times[row["doc_id"]] * row["size"] - row["taken"]) <= row["size"] / 2
        partly += row["taken"] % row["size"] > 0
    assert partly > 0


def test_better_documents_are_drawn_more_often(spark):
    junk = [" ".join(f"w{i}{j}###" for j in range(50)) for i in range(300)]
    rows = mixing.mix_sources(frame(spark, [*junk, *[prose(i, 50) for i in range(300)]], source=["a"] * 600))
    taken = {r["junk"]: r["n"] for r in rows.groupBy((F.col("doc_id") < 300).alias("junk")).agg(F.sum("taken").alias("n")).collect()}
    assert taken[False] > 1.15 * taken[True]


def test_mixing_an_empty_table(spark):
    assert mixing.mix_sources(frame(spark, [])).count() == 0
