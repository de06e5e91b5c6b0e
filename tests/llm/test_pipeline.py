"""The corpus pipeline: every stage's decisions hold, and clean documents stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import mixing, quality
from tests.llm.rows import ODD_TEXTS, frame, prose


@pytest.mark.skipif("TOKENIZER_DIR" not in __import__("os").environ, reason="TOKENIZER_DIR is not set")
def test_stages_on_a_small_collection(spark, tmp_path):
    texts = [*ODD_TEXTS, *[prose(i, 90) for i in range(20, 40)], prose(20, 90)]
    frame(spark, texts, source=["a", "b", None] * 12).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = {i for i, t in enumerate(texts) if i >= len(ODD_TEXTS) and i < len(texts) - 1}
    assert {r["doc_id"] for r in rows} <= clean | {11, 13}  # short, repetitive and copied texts are gone
    assert len({r["doc_id"] for r in rows}) > 10
    assert all(r["ids"] and r["decoded"] for r in rows)


#: Names that the operators use for themselves.
TAKEN = ("size target source_size epochs taken due last_key n_words n_removed kept kept_words base_failed word_chars node component "
         "class bands text_key doc spans start _key _source _lang _times _copy _flat _id _copies _doc _spans _rest _part a b").split()


def test_columns_of_the_caller_survive_every_stage(spark):
    texts = [*ODD_TEXTS, *[prose(i, 90) for i in range(20, 32)], prose(20, 90)]
    docs = frame(spark, texts, source=["a", "b", None] * 9)
    own = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in TAKEN})
    for name, stage in corpus_pipeline.STAGES[:4]:
        plain = stage(spark, docs, "").orderBy("doc_id", "text").collect()
        rows = stage(spark, own, "").orderBy("doc_id", "text").collect()
        assert [tuple(r)[:5] for r in rows] == [tuple(r) for r in plain], name
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in TAKEN), name


def test_operators_accept_columns_of_any_name(spark):
    docs = frame(spark, [prose(i, 90) for i in range(6)]).withColumns({name: F.lit(7) for name in TAKEN})
    for found, replaced in ((mixing.mix_sources(docs), mixing.ADDED), (quality.judge_texts(docs), [*quality.MEASURES, "base_failed", "kept"])):
        rows = found.collect()
        assert len(rows) == 6 and all(r[n] == 7 for r in rows for n in TAKEN if n not in replaced)


def test_mixing_many_sources_in_parts_equals_sending_them(spark, monkeypatch):
    docs = frame(spark, [*ODD_TEXTS, *[prose(i, 90) for i in range(20)]], source=["a", None, "c", "b"] * 9)
    sent = sorted(mixing.mix_sources(docs).collect(), key=str)
    monkeypatch.setattr(mixing, "FEW_SOURCES", 0)
    assert sorted(mixing.mix_sources(docs).collect(), key=str) == sent


def test_an_empty_collection(spark):
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, frame(spark, []), "").count() == 0, name
