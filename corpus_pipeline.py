"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and returns the rows it keeps
with the columns of ``docs``; the last adds token ids. ``run`` stores the result
of every stage, so a lost executor never repeats more than one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, mixing, near_duplicates, passages, quality
from revlens.llm.frames import set_aside
from revlens.session import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    own, bring_back = set_aside(docs, "doc_id", "text", "lang", "source")
    return bring_back(quality.judge_texts(own).where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur elsewhere; documents with nothing left go, untouched texts stay as they are."""
    own, bring_back = set_aside(docs, "text", "n_chars")
    cut = passages.remove_repeats(own)
    changed = F.col("n_removed") > 0
    text = {"text": F.when(changed, F.col("kept_words")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        text["n_chars"] = F.when(changed, F.char_length("kept_words")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return cut.where("n_removed < n_words or n_removed = 0").withColumns(text).transform(bring_back)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and draw documents so that the sources have their target shares of words."""
    own, bring_back = set_aside(docs, "doc_id", "text", "source")
    return bring_back(mixing.repeat_documents(mixing.mix_sources(own)))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and the text that they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_texts(docs, vocabulary, decode=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; results are stored under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
