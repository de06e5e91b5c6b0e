"""Scores of documents under a masked word model that reads both sides of every word.

Each word in turn is hidden and predicted from the two words before and the two
after it. The neighbours enter a fixed random hidden layer, one part for each
position; the output layers are trained, first over groups of words, then over the words of
the group. Training with a fixed hidden layer is convex, so every task trains on
all of its own texts and the weights are averaged. Words outside the network's
vocabulary share one class; its probability is dealt out by how often each of
them occurs in the whole collection. A document's score is the sum of the
log-probabilities of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import Words, split_words
from revlens.session import checkpoint_root

#: Words that the network tells apart are the most frequent ones, in this many groups of as many; the last stands for all others.
GROUPS = 40
HIDDEN = 31
#: Neighbours on each side.
REACH = 2
#: Words handled at once. Training steps start with ``FIRST_STEP`` words and double every ``SAME_STEPS`` steps up to this.
BATCH = 65_536
FIRST_STEP, SAME_STEPS = 1024, 8
#: Weight tables averaged in one task.
FAN_IN = 200


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: the hash of every word of all texts, and how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), fold_case=True):
                found, n = np.unique(words.hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class MaskedModel:
    """The window network. ``weights[0]`` chooses a group; ``weights[1 + g]`` a word of group ``g``."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray | None = None):
        self.order = np.argsort(vocabulary)
        self.sorted = vocabulary[self.order]
        self.weights = np.zeros((GROUPS + 1, GROUPS, HIDDEN + 1), np.float32) if weights is None else weights
        random = np.random.default_rng(5)
        # One more row for the place before the first and after the last word.
        self.hidden = random.normal(size=(2 * REACH, GROUPS**2 + 1, HIDDEN + 1)).astype(np.float32)
        self.steps = 0
        self.speed = np.full((GROUPS + 1, 1, 1), 1e-3, np.float32)

    def words(self, words: Words) -> np.ndarray:
        """Word numbers of a chunk; the highest stands for all words outside the vocabulary."""
        if not len(self.sorted):
            return np.full(len(words.hashes), GROUPS**2 - 1)
        at = np.minimum(np.searchsorted(self.sorted, words.hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == words.hashes, self.order[at], GROUPS**2 - 1)

    def context(self, numbers: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The hidden layer for some words, which see their neighbours in the same text but not themselves."""
        total = np.zeros((len(places), HIDDEN + 1), np.float32)
        for i, step in enumerate([*range(-REACH, 0), *range(1, REACH + 1)]):
            other = np.clip(places + step, 0, len(numbers) - 1)
            inside = (other == places + step) & (owner[other] == owner[places])
            total += self.hidden[i].take(np.where(inside, numbers[other], GROUPS**2), axis=0)
        # A soft step between -1 and 1, cheaper than tanh; the last unit is always on.
        total /= 1 + np.abs(total)
        total[:, HIDDEN] = 1
        return total

    def _layer(self, layer: int, seen: np.ndarray, target: np.ndarray, learn: bool) -> np.ndarray:
        """Log-probabilities of the targets; with ``learn``, a step of training after them."""
        logits = seen @ self.weights[layer].T
        rows = np.arange(len(target))
        found = logits[rows, target]
        # The hidden units and weights are small, so exponentials stay in range.
        shares = np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
        sums = shares @ np.ones(GROUPS, np.float32)
        found = np.minimum(found - np.log(sums), 0)
        if learn:
            shares /= sums[:, None]
            shares[rows, target] -= 1
            slope = shares.T @ seen / len(target)
            self.speed[layer] += (slope**2).mean()
            self.weights[layer] -= 0.3 * slope / np.sqrt(self.speed[layer])
        return found

    def score(self, words: Words, learn: bool = False) -> np.ndarray:
        """The log-probability of every word of a chunk given both sides."""
        numbers, owner = self.words(words), words.text_of()
        out = np.zeros(len(numbers), np.float64)
        start = 0
        while start < len(numbers):
            batch = min(BATCH, FIRST_STEP << min(self.steps // SAME_STEPS, 16)) if learn else BATCH
            self.steps += learn
            # Sorted by group, so that each group's words are one slice.
            places = start + np.argsort((numbers[start : start + batch] % GROUPS).astype(np.uint8), kind="stable")
            seen, group, member = self.context(numbers, owner, places), numbers[places] % GROUPS, numbers[places] // GROUPS
            out[places] = self._layer(0, seen, group, learn)
            bounds = np.searchsorted(group, np.arange(GROUPS + 1))
            for g in np.flatnonzero(np.diff(bounds)):
                part = slice(bounds[g], bounds[g + 1])
                out[places[part]] += self._layer(1 + g, seen[part], member[part], learn)
            start += batch
        return out


@dataclass(frozen=True)
class TrainedModel:
    """The network, and the counts by which words outside its vocabulary share the probability of their class."""

    network: MaskedModel
    #: ``word, n`` for the words that occur more than once.
    counts: DataFrame
    #: Occurrences of all words outside the vocabulary.
    others: int


def train_model(docs: DataFrame) -> TrainedModel:
    """Train on every text; each task's weights count by the number of words it has seen."""
    checkpoint_root(docs.sparkSession)
    counts = word_counts(docs).checkpoint()
    # The most frequent words first; ties go by hash.
    top = counts.orderBy(F.desc("n"), "word").limit(GROUPS**2 - 1).collect()
    others = (counts.agg(F.sum("n")).first()[0] or 0) - sum(r["n"] for r in top)
    vocabulary = np.array([r["word"] for r in top], np.int64).view(np.uint64)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = MaskedModel(vocabulary), 0
        for batch in batches:
            for words in split_words(batch.column("text"), fold_case=True):
                model.score(words, learn=True)
                seen += len(words.hashes)
        if seen:
            part, count = TaskContext.get().partitionId(), GROUPS + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * count, pa.int32()), pa.array(range(count), pa.int32()), pa.array([seen] * count, pa.int64()),
                 pa.array([w.tobytes() for w in model.weights], pa.binary())], ["part", "layer", "seen", "weights"])

    def average(table: pa.Table) -> pa.Table:
        seen = np.sort(table.column("seen").to_numpy())
        order = np.argsort(table.column("part").to_numpy(), kind="stable")
        total = np.zeros(GROUPS * (HIDDEN + 1), np.float64)
        for i in order.tolist():
            total += np.frombuffer(table.column("weights")[i].as_py(), np.float32) * table.column("seen")[i].as_py()
        return pa.Table.from_arrays(
            [pa.array([table.column("part")[0].as_py() // FAN_IN], pa.int32()), table.column("layer").slice(0, 1),
             pa.array([int(seen.sum())], pa.int64()), pa.array([(total / seen.sum()).astype(np.float32).tobytes()], pa.binary())],
            ["part", "layer", "seen", "weights"])

    schema = "part int, layer int, seen bigint, weights binary"
    tables = docs.select("text").mapInArrow(train, schema).checkpoint()
    parts = tables.agg(F.max("part")).first()[0]  # null for an empty table
    while parts:  # a few hundred tables at a time, until one is left for each layer
        tables = tables.groupBy("layer", F.floor(F.col("part") / FAN_IN)).applyInArrow(average, schema).checkpoint()
        parts //= FAN_IN
    weights = {r["layer"]: np.frombuffer(r["weights"], np.float32).reshape(GROUPS, -1) for r in tables.collect()}
    network = MaskedModel(vocabulary, np.array([weights[i] for i in range(GROUPS + 1)]) if weights else None)
    return TrainedModel(network, counts.where("n > 1"), others)


def _shares_of_others(docs: DataFrame, model: TrainedModel) -> DataFrame:
    """``_key, _gain``: per distinct text, the summed logarithms of the counts of its words outside the vocabulary.

    Texts go by their hash. Words that occur once or never add nothing, so only repeated ones are looked up.
    """
    vocabulary = model.network.sorted

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = MaskedModel(vocabulary)
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            for words in split_words(batch.column("text"), fold_case=True):
                other = own.words(words) == GROUPS**2 - 1
                yield pa.RecordBatch.from_pydict({"_key": keys[words.first + words.text_of()[other]],
                                                  "word": words.hashes[other].view(np.int64)})

    texts = docs.select(F.xxhash64("text").alias("_key"), "text")
    found = texts.mapInArrow(others, "_key bigint, word bigint").join(model.counts.hint("shuffle_hash"), "word")
    copies = texts.groupBy("_key").agg(F.count(F.lit(1)).alias("copies"))
    return (found.groupBy("_key").agg(F.sum(F.log("n")).alias("sum")).join(copies, "_key")
            .select("_key", (F.col("sum") / F.col("copies")).alias("_gain")))


def score_texts(docs: DataFrame, model: TrainedModel) -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (summed over the whole ``text``) and ``mean_log_likelihood``.

    Words are runs without ASCII white space, A-Z lower-cased. A word outside the
    vocabulary has the probability of its class times its own share of it; a word that
    the model has never seen counts as seen once. Null and blank texts have 0 words, a
    sum of 0 and a null mean. Columns of these names are replaced.
    """
    names = {"n_words": "bigint", "log_likelihood": "double"}
    docs = docs.drop(*names, "mean_log_likelihood")
    network = model.network
    vocabulary, weights = network.sorted[np.argsort(network.order)], network.weights
    # One occurrence is set aside for words never seen.
    once = -np.log(model.others + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = MaskedModel(vocabulary, weights)
        for batch in batches:
            for words in split_words(batch.column("text"), fold_case=True):
                found = own.score(words) + once * (own.words(words) == GROUPS**2 - 1)
                totals = np.bincount(words.text_of(), found, minlength=len(words)).astype(np.float64)
                part = batch.slice(words.first, len(words))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(words.bounds)), pa.array(totals)],
                                                 [*part.schema.names, *names])

    keyed = docs.withColumn("_text", F.xxhash64("text"))
    scored = keyed.mapInArrow(score, keyed.select("*", *[F.lit(None).cast(t).alias(n) for n, t in names.items()]).schema)
    # Stored, so that many copies of one text can be dealt to several tasks of the join.
    gains = _shares_of_others(docs, model).checkpoint()
    return (scored.join(gains, F.col("_text") == F.col("_key"), "left")
            .withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("_gain", F.lit(0.0)))
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words")).drop("_text", "_key", "_gain"))
