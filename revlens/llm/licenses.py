"""License scans: phrases that name a license, and text blocks that contain a license notice.

Notices are found by an exact set-similarity join between templates and blocks
of text. The distinct words of a template are ordered by how rare they are in
the whole collection. A block that holds the required share of them must hold
one of the first few (prefix filter), must have enough matching words at all
(length filter), and must still have enough left after the first match
(position filter). Only blocks that pass are counted in full.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import Words, split_words

#: ASCII characters other than letters and digits separate words.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices of common licenses, with their labels. The order has no meaning.
TEMPLATES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser "
    "general public license as published by the free software foundation": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
    "general public license as published by the free software foundation": "agpl",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the "
    "license": "apache",
    "licensed under the elastic license 2 0 you may not use this file except in compliance with the elastic "
    "license": "elastic",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noderivatives international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution sharealike international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives international "
    "license": "cc-by-nc-nd",
    "this work is licensed under a creative commons attribution noncommercial sharealike international "
    "license": "cc-by-nc-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
}

#: Words that tell a license from others with nearly the same notice. A block must hold those of the template, and
#: none that would make the notice that of another template.
TELLING_WORDS = {"affero", "apache", "elastic", "lesser", "nc", "noncommercial", "noderivatives", "sharealike"}


def _telling_words(template: str, templates: dict[str, str]) -> tuple[set[str], set[str]]:
    """Telling words that a block must hold to match ``template``, and those that it must not hold."""
    own = set(template.split())
    extended = [set(t.split()) for t in templates if own < set(t.split())]
    return own & TELLING_WORDS, (set().union(*extended) - own) & TELLING_WORDS


@dataclass
class _Matcher:
    """Templates as numbers: every template word has an id, the rarest first; 0 is any other word."""

    hashes: np.ndarray
    ids: np.ndarray
    phrases: list[tuple[np.ndarray, str]]
    members: list[np.ndarray]
    labels: list[str]
    lengths: list[int]
    #: Per template, the ids of the words that a block must hold, and must not hold.
    telling: list[tuple[list[int], list[int]]]

    @classmethod
    def build(cls, phrases: dict[str, str], templates: dict[str, str], order: list[str]) -> _Matcher:
        ids = {word: i + 1 for i, word in enumerate(order)}
        hashed = next(split_words(pa.array([" ".join(order)]), SEPARATORS, True)).hashes if order else np.zeros(0, np.uint64)
        by_hash = np.argsort(hashed)
        return cls(hashed[by_hash], by_hash + 1, [(np.array([ids[w] for w in p.split()]), x) for p, x in phrases.items()],
                   [np.array(sorted({ids[w] for w in t.split()})) for t in templates], list(templates.values()),
                   [len(t.split()) for t in templates],
                   [tuple([ids[w] for w in words] for words in _telling_words(t, templates)) for t in templates])

    def known(self, words: Words) -> np.ndarray:
        """The id of each word of a chunk."""
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words.hashes, self.ids[at], 0)

    def places(self, ids: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where all words of the phrase stand consecutively in one text."""
        at = np.flatnonzero(ids == phrase[0])
        at = at[at + len(phrase) <= len(ids)]
        for i, word in enumerate(phrase):
            at = at[(ids[at + i] == word) & (owner[at + i] == owner[at])]
        return at

    def containments(self, ids: np.ndarray, words: Words, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per template, texts with a block that contains at least ``threshold`` of its distinct words, and how much.

        Blocks are twice as long as the template and start every template length,
        so a notice always lies whole in one of them.
        """
        hits = np.flatnonzero(ids)
        text = np.searchsorted(words.bounds, hits, "right") - 1
        for number, (members, length) in enumerate(zip(self.members, self.lengths, strict=True)):
            needed = math.ceil(threshold * len(members) - 1e-9)
            rank = np.full(ids.max(initial=0) + 1, -1)
            rank[members[members < len(rank)]] = np.arange((members < len(rank)).sum())
            own = rank[ids[hits]] >= 0
            if not own.any():
                continue
            order, owner, place = rank[ids[hits[own]]], text[own], hits[own] - words.bounds[text[own]]
            # A word lies in the block that starts in its own stretch and in the one before.
            stretch = np.concatenate([place // length, place // length - 1])
            owner, order = np.tile(owner, 2), np.tile(order, 2)
            owner, order, stretch = owner[stretch >= -1], order[stretch >= -1], stretch[stretch >= -1]
            last = stretch.max()
            block = owner * (last + 2) + stretch + 1
            # Prefix filter: without any of the first words, too few of the others are left.
            near = np.isin(block, np.unique(block[order <= len(members) - needed]))
            pairs = np.unique(block[near] * len(members) + order[near])
            if not len(pairs):
                continue
            block, order = pairs // len(members), pairs % len(members)
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            counts = np.diff(starts, append=len(block))
            # Length and position filters: enough matching words, and enough room after the rarest.
            likely = (counts >= needed) & (len(members) - order[starts] >= needed)
            required, barred = self.telling[number]
            for word in required:
                likely &= np.isin(block[starts], block[members[order] == word])
            if barred:
                other = np.isin(ids[hits], barred)
                stretch = (hits[other] - words.bounds[text[other]]) // length
                for near in (stretch, stretch - 1):
                    inside = near <= last
                    likely &= ~np.isin(block[starts], text[other][inside] * (last + 2) + near[inside] + 1)
            yield number, block[starts][likely] // (last + 2), counts[likely] / len(members)


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of some words occurs in all texts; the answer is as small as the list."""
    matcher = _Matcher.build({}, {}, words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for chunk in split_words(batch.column("text"), SEPARATORS, True):
                totals += np.bincount(matcher.known(chunk), minlength=len(totals))
        yield pa.RecordBatch.from_pydict({"word": words, "n": totals[1:]})

    counted = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {word: 0 for word in words} | {row["word"]: row["n"] for row in counted.collect()}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """``docs`` with license phrases and notices found in the whole ``text`` (A-Z lower-cased, null as empty).

    ``n_words``; ``n_base``, the places where a phrase stands; ``first_word`` and
    ``last_word``, the smallest and largest such place (words from 0, null if
    none); ``base_labels``, the labels of these phrases; ``labels``, with those
    of templates of which a block of text contains ``threshold`` of the distinct
    words, its telling words included (both distinct, sorted, joined by commas); and ``score``, the highest share of
    a template or phrase found (0 to 1). Columns of these names are replaced. Of two
    notices side by side that differ by one telling word only, the plainer one may be missing.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    if any(re.search(r"[^a-z0-9 ]", text) for text in [*phrases, *templates]):
        raise ValueError("phrases and templates are lower-case words of a-z and 0-9, separated by one space")
    vocabulary = sorted({word for text in [*phrases, *templates] for word in text.split()})
    counts = word_frequencies(docs, vocabulary)
    matcher = _Matcher.build(phrases, templates, sorted(vocabulary, key=lambda w: (counts[w], w)))
    found = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
    docs = docs.drop(*found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[0, 0, None, None, "", "", 0.0] for _ in range(batch.num_rows)]
            for words in split_words(batch.column("text"), SEPARATORS, True):
                for i, n in enumerate(np.diff(words.bounds).tolist()):
                    rows[words.first + i][0] = n
                ids, owner = matcher.known(words), words.text_of()
                base: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in matcher.phrases:
                    for at in matcher.places(ids, owner, phrase).tolist():
                        base.setdefault(int(owner[at]), []).append((at - int(words.bounds[owner[at]]), label))
                labels = {i: {label for _, label in places} for i, places in base.items()}
                for i, places in base.items():
                    row = rows[words.first + i]
                    row[1:5] = len(places), min(places)[0], max(places)[0], ",".join(sorted(labels[i]))
                    row[6] = 1.0
                for number, texts, shares in matcher.containments(ids, words, threshold):
                    for i, share in zip(texts.tolist(), shares.tolist(), strict=True):
                        labels.setdefault(i, set()).add(matcher.labels[number])
                        rows[words.first + i][6] = max(rows[words.first + i][6], share)
                for i, names in labels.items():
                    rows[words.first + i][5] = ",".join(sorted(names))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), found.values(), strict=True)] if rows else [
                pa.array([], t) for t in found.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *found])

    schema = docs.select("*", *[F.lit(None).cast({pa.int64(): "bigint", pa.string(): "string", pa.float64(): "double"}[t])
                                .alias(n) for n, t in found.items()]).schema
    return docs.mapInArrow(scan, schema)
