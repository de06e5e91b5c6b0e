"""Queries over the text collection of a table folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    bpe,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    passages,
    pseudo_likelihood,
    quality,
    token_counts,
)
from revlens.llm.frames import stored


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_longest_match_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_tokens``: greedy longest-match token count of every document."""
    pieces = token_counts.read_pieces(_tokenizer("byte_bpe_50k.json", tokenizers))
    return token_counts.count_tokens(_documents(spark, tables).select("doc_id", "text"), pieces).drop("text")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 4 == 2


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: language of every document, learned from those not held out."""
    docs = _documents(spark, tables).withColumn("held_out", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)))
    languages = language_id.learn_languages(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs.select("doc_id", "held_out", "text"), languages).drop("text")


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id`` and the license phrases and notices of every document."""
    return licenses.scan_licenses(_documents(spark, tables).select("doc_id", "text")).drop("text")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of every document a mix of the sources takes."""
    return mixing.mix_sources(_documents(spark, tables).select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id``, text measures, ``base_failed`` and ``kept`` of every document."""
    measured = quality.measure_texts(_documents(spark, tables).select("doc_id", "text", "lang", "source")).drop("text")
    judged = quality.judge_measured(stored(measured, "text-measures"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def encode_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of every document's ids and of their decoded text."""
    vocabulary = bpe.read_vocabulary(_tokenizer("word_bpe_49k.json", tokenizers))
    coded = bpe.encode_texts(_documents(spark, tables).select("doc_id", "text"), vocabulary, decode=True)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: every document without passages of 35 words that occur elsewhere."""
    cut = passages.remove_repeats(_documents(spark, tables).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of documents with 85 % of their word shingles in common."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables), percent=85).drop("text_key")


def group_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood``: every document under a model trained on all of them."""
    docs = _documents(spark, tables).select("doc_id", "text")
    return pseudo_likelihood.score_texts(docs, pseudo_likelihood.train_model(docs)).drop("text")
