"""The masked word model: real order scores above shuffled order, on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import pseudo_likelihood
from tests.llm.rows import ODD_TEXTS, frame


def sentence(pick):
    """Made-up sentences in which neighbours say much about each word."""
    kind = pick.choice(["cat drinks warm milk", "dog chases red balls", "bird sings old songs", "fish likes cold water"])
    return f"the {kind} today"


def test_order_matters_on_unseen_texts(spark):
    pick = random.Random(4)
    texts = [" ".join(sentence(pick) for _ in range(60)) for _ in range(400)]
    model = pseudo_likelihood.train_model(frame(spark, texts[:350]))
    shuffled = [" ".join(pick.sample(t.split(), len(t.split()))) for t in texts[350:]]
    rows = pseudo_likelihood.score_texts(frame(spark, texts[350:] + shuffled), model).orderBy("doc_id").collect()
    means = [r["mean_log_likelihood"] for r in rows]
    assert min(means[:50]) > max(means[50:])
    assert np.mean(means[:50]) > -2.2  # guessing by frequency alone gives about -2.6


def test_odd_rows_and_repeated_runs(spark):
    docs = frame(spark, ODD_TEXTS).withColumn("n_words", F.lit("clash"))
    first, second = ([r["log_likelihood"] for r in pseudo_likelihood.score_texts(docs, pseudo_likelihood.train_model(docs)).collect()]
                     for _ in range(2))
    assert first == pytest.approx(second)
    assert first[:3] == [0, 0, 0]
    assert all(x < 0 for x in first[3:])
    assert pseudo_likelihood.score_texts(frame(spark, []), pseudo_likelihood.train_model(frame(spark, []))).count() == 0


def test_rare_words_share_their_class_by_count(spark):
    # Made-up words: more frequent ones than the network tells apart, and one that is rare but real.
    common = [f"w{i}" for i in range(1700)]
    model = pseudo_likelihood.train_model(frame(spark, [" ".join(common)] * 6 + ["w1 w2 seldom w3 w4"] * 3))
    texts = ["w1 w2 seldom w3 w4", "w1 w2 qzxvk w3 w4", "w1 w2 seldom w3 w4", "w1 seldom w2 seldom", "w1 qzxvk w2 qzxvk"]
    rows = pseudo_likelihood.score_texts(frame(spark, texts), model).orderBy("doc_id").collect()
    real, noise, again, twice, noise_twice = (r["log_likelihood"] for r in rows)
    assert real == pytest.approx(again)
    assert real - noise == pytest.approx(np.log(3))
    assert twice - noise_twice == pytest.approx(2 * np.log(3))
    assert rows[0]["mean_log_likelihood"] == pytest.approx(real / 5)
