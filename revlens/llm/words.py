"""Words of whole texts as NumPy arrays, for the operators that compare texts by word sequences.

A batch of texts is one UTF-8 buffer. Word boundaries and a 64-bit hash of every
word come from a few passes over that buffer, with no Python object per word.
The hash of a word is a polynomial in random byte values, taken from running
sums (the base is odd, so it has an inverse modulo 2**64), then mixed. It
depends on the word alone, so all tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Separators of plain words: space and the control characters tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes handled at once; bounds the memory of a task, except that one text is never split.
CHUNK_BYTES = 512 << 10

_BYTES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1 << 10)
    down = _powers(_INVERSE, 1 << 10)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end."""
    up, down = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes, by its first word; empty if there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return sequence_hashes(hashes, starts, starts + size)


@dataclass
class Words:
    """The words of some texts: ``bounds[i]:bounds[i + 1]`` are those of text ``first + i``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of(self) -> np.ndarray:
        """The text (from 0, within this chunk) that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def split_words(texts: pa.Array, separators: bytes = BLANKS, fold_case: bool = False) -> Iterator[Words]:
    """Chunks of the words of ``texts``, in order; null texts have none.

    ``separators`` are single-byte characters. ``fold_case`` hashes A-Z as a-z
    (``data`` keeps the original bytes).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    values = _BYTES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first],
                     is_word, values)
        first = last


def _chunk(first: int, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, values: np.ndarray) -> Words:
    inside = is_word[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[inner] = inside[inner]
    stops[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(first, data, starts, ends, sequence_hashes(values[data], starts, ends),
                 np.searchsorted(starts, offsets))


def join_words(words: Words, keep: np.ndarray) -> pa.StringArray:
    """The chosen words of each text of a chunk, joined by one space."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    places = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(starts - places[:-1], sizes) + np.arange(places[-1])
    out = np.append(words.data, np.uint8(0x20))[source]
    out[places[1:] - 1] = 0x20
    # Each text ends with a space too many.
    bounds = places[np.concatenate([[0], np.cumsum(keep)])[words.bounds]]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    out = np.delete(out, last)
    offsets = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes()))
