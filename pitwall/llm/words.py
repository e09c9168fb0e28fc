"""Words of whole Arrow columns as numbers, found with NumPy instead of a loop over words.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return, so UTF-8 letters never split.  Sequences of words are hashed from prefix
sums: the hash of words ``[a, b)`` takes one subtraction whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text handled at once; a longer document is still handled whole.
CHUNK_BYTES = 1_000_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: Parts words at all ASCII characters but letters, digits and the apostrophe.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() and b != 39 for b in range(256)])
_KEEP = np.arange(256, dtype=np.uint8)
_LOWER = _KEEP.copy()
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of a run of documents.

    ``data`` holds their bytes, ``starts`` and ``ends`` each word's place there, ``hashes``
    one number per word, and words ``offsets[i]`` to ``offsets[i + 1]`` are document i's.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Sequences:
    """Hashes of any runs of the given numbers, each from two prefix sums."""

    def __init__(self, numbers: np.ndarray, base: int = _WORD_BASE):
        n = len(numbers)
        self.inverse = pow(base, -1, 1 << 64)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(numbers * _power(base, n), out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the numbers at [start, end) of each pair."""
        back = _power(self.inverse, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts]
                   + (ends - starts).astype(np.uint64))


def byte_sequences(data: np.ndarray) -> Sequences:
    """Hashes of any runs of bytes; equal bytes have equal hashes everywhere."""
    return Sequences(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE)


def word_hash(word: bytes) -> int:
    """The hash that ``split_words`` gives this word."""
    data = np.frombuffer(word, np.uint8)
    return int(byte_sequences(data).hash(np.array([0]), np.array([len(data)]))[0])


def split_words(data: np.ndarray, text_offsets: np.ndarray, lower: bool = False,
                separators: np.ndarray = _SEPARATOR) -> Words:
    """Words of the texts that lie in ``data`` between consecutive offsets.

    ``separators`` tells for each of the 256 byte values whether it parts words.
    """
    gap = separators[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(gap[1:], gap[:-1], out=edge[1:-1])
    edge[text_offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    word = ~gap[starts] if len(data) else np.zeros(0, bool)
    starts, ends = starts[word], ends[word]
    letters = (_LOWER if lower else _KEEP)[data]
    hashes = byte_sequences(letters).hash(starts, ends)
    return Words(letters, starts, ends, hashes, np.searchsorted(starts, text_offsets))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) \
        -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``chunk_bytes``: first row, last row + 1, bytes, offsets.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], \
            offsets[first:last + 1] - offsets[first]
        first = last


def word_chunks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """The words of an Arrow text column, a run of whole rows at a time."""
    for first, last, data, offsets in text_chunks(texts):
        yield first, last, split_words(data, offsets, lower)


def within(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` words that stay inside one document, and its index."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(owner)) - before[owner] + offsets[:-1][owner], owner


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers as Spark's long."""
    return x.view(np.int64)
