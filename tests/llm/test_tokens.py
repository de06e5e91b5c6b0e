"""Token counts, language identification and byte-pair encoding."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import bpe, language_id, queries, token_counts
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS, frame

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def greedy(word: bytes, pieces: set[bytes]) -> int:
    count = 0
    while word:
        size = next(n for n in range(len(word), 0, -1) if n == 1 or word[:n] in pieces)
        word, count = word[size:], count + 1
    return count


def test_longest_match_counts_equal_a_greedy_search(spark):
    pieces = token_counts.read_pieces(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = [t for t in ODD_TEXTS if not t or len(t) < 2000]
    found = token_counts.count_tokens(frame(spark, texts).withColumn("n_tokens", F.lit("clash")), pieces).collect()
    known = set(pieces)
    assert [r["n_tokens"] for r in found] == [
        sum(greedy(b" " + w, known) for w in (t or "").encode().split()) for t in texts]


def test_longest_match_follows_links_over_several_pieces():
    match = token_counts.LongestMatch([b"abcd", b"bc", b"cde", b"abcdefg"])
    for word in (b"abcdef", b"abcdefg", b"abcde", b"bcdef", b"xabcdx", b""):
        assert match.count(word) == greedy(word, {b"abcd", b"bc", b"cde", b"abcdefg"})


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    texts = [*ODD_TEXTS, "ab" * 40 + "́", "o'clock WE'LL it's", "<|startoftext|>", "a\n<|endoftext|>b"]
    rows = bpe.decode_ids(bpe.encode_texts(frame(spark, texts), vocabulary), vocabulary).collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_all_documents_equals_the_tokenizers_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    rows = bpe.encode_texts(spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet"), vocabulary).collect()
    expected = library.encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)
    assert [r["ids"] for r in rows] == [e.ids for e in expected]


def test_every_character_is_encoded_as_the_tokenizers_library_does():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    characters = [chr(i) for i in [*range(0xD800), *range(0xE000, 0x110000)]]
    texts = ["a" + "1b".join(characters[i : i + 50]) + "c" for i in range(0, len(characters), 50)]
    for start in range(0, len(texts), 2000):
        part = texts[start : start + 2000]
        expected = [np.array(e.ids, np.int32).tobytes() for e in library.encode_batch(part, add_special_tokens=False)]
        differ = [ascii(text) for text, a, b in zip(part, encoder.encode(part), expected, strict=True) if a != b]
        assert not differ


def test_one_pass_encodes_and_decodes(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(FOLDER, "word_bpe_49k.json"))
    docs = frame(spark, ODD_TEXTS).withColumn("decoded", F.lit(7))
    both = bpe.encode_texts(docs, vocabulary, decode=True)
    assert both.collect() == bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).select(both.columns).collect()
    assert bpe.encode_texts(frame(spark, []), vocabulary, decode=True).count() == 0


def test_decoding_skips_unknown_ids_and_nulls(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(FOLDER, "word_bpe_49k.json"))
    rows = spark.createDataFrame([([320, 10**6, None, -5, 320],), (None,), ([],)], "ids array<int>")
    assert [r["decoded"] for r in bpe.decode_ids(rows, vocabulary).collect()] == ["a</w> a</w>", "", ""]


def test_languages_of_held_out_documents(spark):
    found = queries.identify_languages(spark, tables_dir("sf0.01"))
    truth = spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    scored = found.where("held_out").join(truth.where("lang is not null"), "doc_id")
    assert scored.where("lang_pred = lang").count() >= 0.97 * scored.count() > 0


def test_languages_of_odd_rows(spark):
    learned = language_id.learn_languages(frame(spark, ["the house and the garden", "das haus und der garten", None, "12"],
                                                lang=["en", "de", "xx", "yy"]))
    assert list(learned) == ["de", "en"]
    rows = language_id.predict_language(frame(spark, [None, "", "123 !?", "und das", "the and"]), learned).collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [r["lang_pred"] for r in language_id.predict_language(frame(spark, ["text"]), {}).collect()] == ["und"]
    assert language_id.predict_language(frame(spark, []), learned).count() == 0


def test_language_bundles_equal_a_loop_over_trigrams():
    texts = [*ODD_TEXTS, "\U00032000\U00032001", "ß1ß Ab"]
    letters, symbol, size = language_id._letter_vectors(64), language_id._symbol_of(), 0
    for bundle in language_id._bundles(texts, 64):
        for row in bundle:
            text, expected = f" {texts[size] or ''} ", np.zeros(64)
            for a, b, c in zip(text, text[1:], text[2:], strict=False):
                if b.isalpha():
                    a, b, c = (letters[symbol[ord(x)]] for x in (a, b, c))
                    expected += np.roll(a, 2) * np.roll(b, 1) * c
            assert np.array_equal(row, expected)
            size += 1
    assert size == len(texts)


def test_rare_letters_have_a_language(spark):
    rare = "\U00032000\U00032001\U00032002"
    learned = language_id.learn_languages(frame(spark, ["the house", rare], lang=["en", "rare"]))
    assert [r["lang_pred"] for r in language_id.predict_language(frame(spark, [rare]), learned).collect()] == ["rare"]
