"""Token counts by greedy longest match, without building the pieces.

The vocabulary is a trie whose nodes have failure links. Where a word cannot be
followed further, the longest pieces seen so far are complete: the node says how
many, and the link leads to the node for the letters left over. Each byte is
thus read once, however often the greedy match would have had to start again.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts a task keeps; the memory of common words starts anew when it is full.
REMEMBERED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in sorted(plain)} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file (JSON, ``model.vocab``), as bytes."""
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        return [bytes(letters[x] for x in piece) for piece in json.load(file)["model"]["vocab"]]


class LongestMatch:
    """Counts the pieces of a word. All 256 single bytes count as pieces, so every word can be split."""

    def __init__(self, pieces: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            ends[node] = True
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if ends.get(node):
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while byte not in self.next[at]:
                    count += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.next[at][byte], count

    def count(self, word: bytes) -> int:
        following, link, popped = self.next, self.link, self.popped
        node = total = 0
        for byte in word:
            while byte not in following[node]:
                total += popped[node]
                node = link[node]
            node = following[node][byte]
        while node:
            total += popped[node]
            node = link[node]
        return total


class _Counts(dict):
    """Pieces per word, each worked out once while it is remembered."""

    def __init__(self, match: LongestMatch):
        super().__init__()
        self.match = match

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self.match.count(b" " + word)
        if len(word) < 64:
            self[word] = found
        return found


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``docs`` with ``n_tokens``: the greedy longest-match pieces of the whole ``text``.

    Words are runs without ASCII white space; each is matched with one leading
    space, as vocabularies mark the start of a word. Null and blank texts have
    0. An existing ``n_tokens`` is replaced. ``pieces`` travels with the tasks,
    so its size is that of a vocabulary, not of the data.
    """
    docs = docs.drop("n_tokens")
    packed = json.dumps([p.decode("latin-1") for p in pieces])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(LongestMatch([p.encode("latin-1") for p in json.loads(packed)]))
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            totals = [sum(map(counts.__getitem__, (t.as_py() or b"").split())) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())],
                                             [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, docs.select("*", F.lit(0).cast("bigint").alias("n_tokens")).schema)
