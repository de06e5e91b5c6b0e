"""Byte-pair encoding and decoding with a given vocabulary of merges and word ends.

A word starts as one part per byte. The ranks of neighbouring parts lie in one
contiguous array; the lowest is found by scanning, its boundary is deleted, and
the two ranks beside it are looked up again. The new words of several texts
share these arrays, so each pass does one merge in every word. Very long words,
where scanning would be quadratic, take the same merges from a heap.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.token_counts import byte_letters

#: Bytes of runs of letters, and of their ids, that a task remembers; the memory starts anew when it is full.
REMEMBERED_BYTES = 50 << 20
#: What Python adds to each remembered run.
BYTES_PER_RUN = 180
#: Letters and digits that Unicode 16 added. Encoding follows that version, whatever Python and ``regex`` know.
UNICODE_16 = """
1c89-1c8a a7cb-a7cd a7da-a7dc 105c0-105f3 10d40-10d65 10d6f-10d85 10ec2-10ec4 11380-11389 1138b 1138e 11390-113b5 113b7
113d1 113d3 116d0-116e3 11bc0-11be0 11bf0-11bf9 13460-143fa 16100-1611d 16130-16139 16d40-16d6c 16d70-16d79 18cff
1ccf0-1ccf9 1e5d0-1e5ed 1e5f0-1e5fa
"""
#: Capitals that Unicode 16 and 17 added, with their small letters; Python 3.13 does not lower them.
CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
            0xA7DA: 0xA7DB, 0xA7DC: 0x19B, **{i: i + 0x20 for i in range(0x10D50, 0x10D66)},
            **{i: i + 0x1B for i in range(0x16EA0, 0x16EB9)}}
#: Texts encoded together, and their characters; the new words of all of them are merged side by side.
TEXTS_AT_ONCE, CHARACTERS_AT_ONCE = 500, 2_000_000
#: Words with more bytes than this use the heap.
SHORT_WORD = 64
NEVER = 1 << 60


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a vocabulary file (JSON of the tokenizers library)."""

    tokens: tuple[str, ...]
    merges: tuple[tuple[str, str], ...]
    specials: tuple[tuple[str, int], ...]
    pattern: str
    word_end: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary whose texts are composed (NFC), lower-cased and split by one pattern.

    Ids must run from 0 without gaps, special tokens included; other kinds of
    vocabulary raise an error.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, steps = stored["model"], stored["pre_tokenizer"].get("pretokenizers", [])
    kinds = [x["type"] for x in (stored["normalizer"] or {}).get("normalizers", [])]
    if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"]:
        raise ValueError(f"{path} is not a lower-casing byte-level BPE vocabulary")
    ids = model["vocab"] | {x["content"]: x["id"] for x in stored["added_tokens"]}
    tokens = sorted(ids, key=ids.get)
    if [ids[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path} has gaps in its ids")
    merges = tuple(tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
    return Vocabulary(tuple(tokens), merges, tuple((x["content"], x["id"]) for x in stored["added_tokens"]),
                      steps[0]["pattern"]["Regex"], model["end_of_word_suffix"] or "")


@functools.cache
def _newer_characters() -> str:
    """Letters and digits that ``regex`` knows from Unicode versions after 16, escaped for a character class."""
    known = {i for a, *b in (x.split("-") for x in UNICODE_16.split()) for i in range(int(a, 16), int(b[0] if b else a, 16) + 1)}
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", everything)
             if unicodedata.category(c) == "Cn" and ord(c) not in known]
    breaks = [i for i in range(1, len(newer)) if newer[i] != newer[i - 1] + 1]
    return "".join(f"\\U{newer[a]:08x}-\\U{newer[b - 1]:08x}"
                   for a, b in itertools.pairwise([0, *breaks, len(newer)]) if b > a)


def _word_pattern(pattern: str) -> regex.Pattern:
    """``pattern`` with letters and digits as of Unicode 16."""
    newer = _newer_characters()
    if newer:
        # Inside a class that excludes letters and digits, the newer characters are symbols again.
        pattern = pattern.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])")
        pattern = pattern.replace(r"[\p{L}]", rf"(?:(?![{newer}])\p{{L}})").replace(
            r"[\p{N}]", rf"(?:(?![{newer}])\p{{N}})")
    return regex.compile(pattern)


class Encoder:
    """Encodes whole texts to ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {token: i for i, token in enumerate(vocabulary.tokens)}
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.inner = np.array([ids[letters[b]] for b in range(256)])
        self.last = np.array([ids[letters[b] + vocabulary.word_end] for b in range(256)])
        self.size = len(ids)
        merges = sorted((ids[a] * self.size + ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(vocabulary.merges))
        self.pairs, self.ranks, self.merged = np.array([*merges, (NEVER, NEVER, 0)]).T.copy()
        self.by_rank = np.zeros(len(merges), np.int64)
        self.by_rank[self.ranks[:-1]] = self.merged[:-1]
        self.words = _word_pattern(vocabulary.pattern).findall
        self.capitals = regex.compile("[" + "".join(map(chr, CAPITALS)) + "]").search
        self.specials = {text: np.array([i], np.int32).tobytes() for text, i in vocabulary.specials}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")").split if self.specials else None
        self._forget()

    def _forget(self) -> None:
        self.known, self.bytes = dict(self.specials), 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, ``NEVER`` where they don't merge."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The ids of many short words, which take one merge each per pass over their joint arrays."""
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer(b"".join(words), np.uint8)
        parts, owner = self.inner[letters], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        parts[ends] = self.last[letters[ends]]
        ranks = np.full(len(parts), NEVER)
        ranks[:-1] = np.where(owner[1:] == owner[:-1], self._rank(parts[:-1], parts[1:]), NEVER)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(parts):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), counts)
            over = lowest == NEVER
            if over.any():
                done.append((owner[over], parts[over]))
                owner, parts, ranks, lowest = (x[~over] for x in (owner, parts, ranks, lowest))
                if not len(parts):
                    break
            found = np.flatnonzero(ranks == lowest)
            at = found[np.diff(owner[found], prepend=-1) != 0]  # the leftmost in each word
            parts[at] = self.by_rank[ranks[at]]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            ranks[at] = ranks[at + 1]  # whether the next part is the last of its word
            owner, parts, ranks = owner[keep], parts[keep], ranks[keep]
            at -= np.arange(len(at))
            right = at[(at + 1 < len(parts))]
            right = right[owner[right] == owner[right + 1]]
            ranks[right] = self._rank(parts[right], parts[right + 1])
            left = at[at > 0] - 1
            left = left[owner[left] == owner[left + 1]]
            ranks[left] = self._rank(parts[left], parts[left + 1])
        owner, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        parts = parts[np.argsort(owner, kind="stable")].astype(np.int32)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))]) * 4
        data = parts.tobytes()
        return [data[a:b] for a, b in itertools.pairwise(bounds.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """The ids of one word of any length, in time that grows little faster than the word."""
        parts = self.inner[np.frombuffer(word, np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        size = len(parts)
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        heap: list[tuple[int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] >= 0]
            if lefts:
                ranks = self._rank(np.array([parts[i] for i in lefts]), np.array([parts[after[i]] for i in lefts]))
                for i, rank in zip(lefts, ranks.tolist(), strict=True):
                    if rank != NEVER:
                        heapq.heappush(heap, (rank, i, parts[i], parts[after[i]]))

        offer(list(range(size - 1)))
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right < 0 or parts[right] != b:
                continue  # one of the two parts has been merged since
            parts[left], parts[right], after[left] = int(self.by_rank[rank]), -1, after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer([before[left], left])
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def _runs(self, text: str) -> list[str]:
        """The text cut at spaces and around special tokens. No word spans a space."""
        if self.cut is None or not any(s in text for s in self.specials):
            return text.replace("\n", " ").split(" ")
        return [run for x in self.cut(text) for run in ([x] if x in self.specials else x.replace("\n", " ").split(" "))]

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs and remember them."""
        if not runs:
            return
        joined = "\n".join(runs)
        if not joined.isascii():
            # Letters are lowered one by one, so a capital sigma never takes its word-final form.
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
            if self.capitals(joined):
                joined = joined.translate(CAPITALS)
        lowered = joined.lower().split("\n")
        mixed = {run: self.words(run) for run in set(lowered) if not run.isalpha()}
        words = list(set(lowered).difference(mixed).union(*mixed.values()))
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        short = [i for i, w in enumerate(coded) if len(w) <= SHORT_WORD]
        ids = dict(zip([words[i] for i in short], self.merge_short([coded[i] for i in short]), strict=True)) if short else {}
        ids |= {words[i]: self.merge_long(w) for i, w in enumerate(coded) if len(w) > SHORT_WORD}
        ids |= {run: b"".join([ids[w] for w in found]) for run, found in mixed.items()}
        self.known.update(zip(runs, map(ids.__getitem__, lowered), strict=True))
        self.bytes += sum(map(len, runs)) + sum(len(ids[run]) for run in lowered) + BYTES_PER_RUN * len(runs)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers. Special tokens written in a text become their own ids."""
        runs = [self._runs(text) for text in texts]
        if self.bytes > REMEMBERED_BYTES:
            self._forget()
        self._learn(list(set().union(*runs) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, x)) for x in runs]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few enough texts and characters to work on together; one text is never split."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + TEXTS_AT_ONCE, int(np.searchsorted(ends, before + CHARACTERS_AT_ONCE, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


def _joined_tokens(lists: pa.ListArray, tokens: pa.StringArray) -> pa.StringArray:
    """The tokens of each list of ids, joined by one space; ids outside the vocabulary are left out."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    flat = np.asarray(pc.fill_null(lists.flatten(), -1))
    valid = (flat >= 0) & (flat < len(tokens))
    ends = np.concatenate([[0], np.cumsum(valid)])[np.concatenate([[0], np.cumsum(sizes)])]
    words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(pa.array(flat[valid])))
    return pc.binary_join(words, " ")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids array<int>``: the tokens of the whole ``text``, none for null and blank texts.

    With ``decode``, also ``decoded``: the text that the ids stand for, from the
    same pass over the data. Existing columns of these names are replaced. The
    vocabulary travels with the tasks.
    """
    added = {"ids": F.lit(None).cast("array<int>")} | ({"decoded": F.lit("")} if decode else {})
    docs, names = docs.drop(*added), [*docs.drop(*added).columns, *added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = Encoder(vocabulary), pa.array(vocabulary.tokens, pa.string())
        for batch in batches:
            for part in _slices(batch):
                found = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(found), np.int32)))
                new = [ids, _joined_tokens(ids, tokens)] if decode else [ids]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names)

    return docs.mapInArrow(encode, docs.withColumns(added).schema)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``decoded``: the tokens of ``ids`` as text, joined by one space; null ids give an empty text.

    Ids outside the vocabulary are left out. An existing ``decoded`` is replaced.
    """
    docs = docs.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary.tokens, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, _joined_tokens(part.column("ids"), tokens)],
                                                 [*part.schema.names, "decoded"])

    return docs.mapInArrow(decode, docs.select("*", F.lit("").alias("decoded")).schema)
