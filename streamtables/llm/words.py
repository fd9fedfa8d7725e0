"""Vectorised splitting and hashing of the words of many texts.

A word is a run of bytes other than the ASCII white space characters (space
and 0x09 to 0x0D).  Texts are processed in slices of about a megabyte, so the
memory of a task does not depend on its number of rows; a longer text forms a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Byte values that belong to words: all but white space, or letters only (bytes of non-ASCII characters count as letters).
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo 2**64; the table is kept and grows when a longer text needs it."""
    table = _powers.get(name)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each span; equal sequences have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table("up", _BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts ``first`` to ``first + len(bounds) - 2`` of a batch."""

    first: int
    data: np.ndarray  # bytes of the texts
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray  # uint64 per word
    bounds: np.ndarray  # words bounds[i] to bounds[i + 1] belong to text i

    def word_bytes(self, i: int) -> list[bytes]:
        """The words of text ``i``."""
        if self.bounds[i] == self.bounds[i + 1]:
            return []
        return self.data[self.starts[self.bounds[i]] : self.ends[self.bounds[i + 1] - 1]].tobytes().split()

    def grams(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the n words from each word on; the last n - 1 of a text reach into the next."""
        return rolling(self.hashes, n, seed)


def rolling(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Order-sensitive hash of every n consecutive values (values past the end count as 0)."""
    base = np.uint64((0xD6E8FEB86659FD93 + 2 * 0x632BE59BD9B4E019 * seed) % 2**64 | 1)
    total = np.zeros(len(hashes), dtype=np.uint64)
    part, width, done, scale = hashes.copy(), 1, 0, 1
    while True:
        if n & width:  # the next `width` values, after the `done` ones that total holds
            total[: len(total) - done or None] += part[done:] * np.uint64(scale)
            done += width
            scale = scale * pow(int(base), width, 2**64) % 2**64
        if done == n or done >= len(hashes):
            return mix(total)
        step = np.uint64(pow(int(base), width, 2**64))
        longer = part.copy()
        if width < len(part):
            longer[:-width] += part[width:] * step
        part, width = longer, width * 2


def split_words(texts: pa.Array, lower: bool = False, word_bytes: np.ndarray = SPACED) -> Iterator[Words]:
    """Words of a column of texts, slice by slice; a null counts as an empty text.

    ``lower`` lower-cases A to Z.  ``word_bytes`` marks the byte values that
    words consist of: ``SPACED`` or ``LETTERS``.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        data = buffer[offsets[first] : offsets[last]]
        if lower:
            data = _LOWER[data]
        edges = offsets[first : last + 1] - offsets[first]
        yield _split(first, data, edges, word_bytes)
        first = last


def text_of_word(words: Words, upto: int) -> np.ndarray:
    """Index of the text, within the slice, of each of the first ``upto`` words."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:upto]


def _split(first: int, data: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray) -> Words:
    word = word_bytes[data]
    after = np.zeros(len(data) + 1, dtype=bool)  # a word goes on from the byte before
    after[1:] = word
    after[edges] = False
    starts = np.flatnonzero(word & ~after[:-1])
    goes_on = np.zeros(len(data), dtype=bool)
    goes_on[:-1] = word[1:]
    inner = edges[(edges > 0)] - 1
    goes_on[inner] = False
    ends = np.flatnonzero(word & ~goes_on) + 1
    return Words(first, data, starts, ends, span_hashes(_BYTE[data], starts, ends), np.searchsorted(starts, edges))
