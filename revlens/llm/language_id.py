"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is bound
by multiplying the vectors of its letters, the first two rotated by two places
and by one; a text is the sum (bundle) of its trigrams, and a language is the
sum of its training texts. A text gets the language whose bundle is closest by
cosine. Training sums are exact integers, so results do not depend on how the
rows are partitioned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters are told apart in this many classes: a boundary, a to z, and the others spread over the rest.
SYMBOLS = 64
#: No letters are assigned from this code point on.
END_OF_LETTERS = 0x34000
#: Characters handled at once; a single text is never split.
CHUNK_CHARS = 1 << 20
#: Highest number of languages; each keeps one bundle on the driver and in every task.
MAX_LANGUAGES = 10_000


@functools.cache
def _symbol_of() -> np.ndarray:
    """The class of each code point: 0 for anything that is not a letter; upper and lower case share one."""
    table = np.zeros(END_OF_LETTERS + 1, np.uint8)
    for code in range(END_OF_LETTERS):
        letter = chr(code)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            table[code] = small - 96 if 97 <= small <= 122 else 27 + small * 2654435761 % 2**32 % (SYMBOLS - 27)
    return table


@functools.cache
def _letter_vectors(dimensions: int) -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, dimensions))


def _gram_vectors(grams: np.ndarray, dimensions: int) -> np.ndarray:
    letters = _letter_vectors(dimensions)
    return (np.roll(letters, 2, axis=1)[grams // SYMBOLS**2] * np.roll(letters, 1, axis=1)[grams // SYMBOLS % SYMBOLS]
            * letters[grams % SYMBOLS])


def _bundles(texts: list[str | None], dimensions: int) -> Iterator[np.ndarray]:
    """The summed trigram vectors of each text, some texts at a time; a text without letters sums to zero."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i - first >= 255 or i == len(texts) - 1:
            yield _bundle_chunk([t or "" for t in texts[first : i + 1]], dimensions)
            first, size = i + 1, 0


def _bundle_chunk(texts: list[str], dimensions: int) -> np.ndarray:
    # One blank before and after each text keeps trigrams inside it.
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbol_of()[np.minimum(codes, END_OF_LETTERS)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    middle = np.flatnonzero(symbols[1:-1]) + 1
    grams = (symbols[middle - 1].astype(np.int64) * SYMBOLS + symbols[middle]) * SYMBOLS + symbols[middle + 1]
    seen = np.zeros(SYMBOLS**3, bool)
    seen[grams] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(SYMBOLS**3, np.int64)
    place[distinct] = np.arange(len(distinct))
    counts = np.bincount(owner[middle - 1] * len(distinct) + place[grams], minlength=len(texts) * len(distinct))
    return counts.reshape(len(texts), len(distinct)).astype(np.float32) @ _gram_vectors(distinct, dimensions)


def learn_languages(docs: DataFrame, dimensions: int = 512) -> dict[str, np.ndarray]:
    """One bundle per language from all rows of ``docs`` (``text``, ``lang``) with a language and a letter.

    Sums are combined inside the tasks, then by Spark, so the driver receives one
    vector per language. More than ``MAX_LANGUAGES`` distinct values raise an error.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, start = batch.column("lang").to_pylist(), 0
            for chunk in _bundles(batch.column("text").to_pylist(), dimensions):
                for lang in set(langs[start : start + len(chunk)]):
                    rows = [i for i in range(len(chunk)) if langs[start + i] == lang]
                    sums[lang] = sums.get(lang, 0) + chunk[rows].sum(axis=0, dtype=np.float64)
                start += len(chunk)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()),
             "bundle": pa.array([np.rint(v).astype(np.int64) for v in sums.values()], pa.list_(pa.int64()))})

    parts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
             .mapInArrow(bundle, "lang string, bundle array<bigint>"))
    sums = (parts.select("lang", F.posexplode("bundle").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    rows = sums.limit(MAX_LANGUAGES * dimensions + 1).collect()
    if len(rows) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    out: dict[str, np.ndarray] = {}
    for lang, place, value in rows:
        out.setdefault(lang, np.zeros(dimensions, np.float32))[place] = value
    return {lang: out[lang] for lang in sorted(out) if out[lang].any()}


def predict_language(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the cosine to that language's bundle, 0 to 1).

    Whole texts are read. A null text, a text without letters, or no learned
    language gives ``und`` and 0. Ties go to the first language by name. Existing
    columns with the two names are replaced.
    """
    names = [*languages, "und"]
    dimensions = len(next(iter(languages.values()))) if languages else 1
    profiles = np.array([v / np.linalg.norm(v) for v in languages.values()], np.float32).reshape(-1, dimensions)
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for chunk in _bundles(batch.column("text").to_pylist(), dimensions) if len(profiles) else ():
                norms = np.linalg.norm(chunk, axis=1)
                cosines = chunk @ profiles.T / np.maximum(norms, 1e-9)[:, None]
                top = cosines.argmax(axis=1)
                best.append(np.where(norms > 0, top, len(profiles)))
                scores.append(np.where(norms > 0, cosines[np.arange(len(top)), top].clip(0, 1), 0))
            place = np.concatenate(best) if best else np.full(batch.num_rows, len(profiles))
            score = np.concatenate(scores).astype(np.float64) if scores else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()).take(pa.array(place)), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)
