"""Hashes of words and word shingles, computed for whole Arrow columns at once.

A column's UTF-8 bytes are hashed with array operations, so no Python string
is made for a word. Working memory is bounded: long columns are hashed in
slices that begin at a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers never vanish modulo 2**64

_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words as runs of anything but ASCII white space.
BETWEEN_BLANKS = ~_BLANKS
#: Words as runs of ASCII letters and digits and of all other characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; A to Z count as a to z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(1))


_VALUES = _byte_values()


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each row starts in them (one more entry than rows); null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_starts(data: np.ndarray, rows: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """Where the words start in ``data``; a word ends with its row at the latest."""
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = rows[:-1][rows[:-1] < len(data)]
    first[edges] = inside[edges]
    return np.flatnonzero(first)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = BETWEEN_BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and where each row's words start among them (one more entry than rows)."""
    data, rows = column_bytes(texts)
    starts = word_starts(data, rows, word_bytes)
    bounds = np.searchsorted(starts, rows)
    hashes = np.zeros(len(starts), np.uint64)
    values = np.where(word_bytes, _VALUES, np.uint64(0))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
        end = starts[to] if to < len(starts) else len(data)
        begins = starts[at:to] - starts[at]
        length = np.diff(begins, append=end - starts[at])
        place = np.arange(end - starts[at]) - np.repeat(begins, length)
        powers = np.multiply.accumulate(np.full(int(length.max()), _BASE, np.uint64))
        hashes[at:to] = np.add.reduceat(values[data[starts[at] : end]] * powers[place], begins)
        at = to
    return mix(hashes), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words of one text; with fewer words, one hash of all of them; none for no words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total + words[i : i + len(total)]) * np.uint64(_BASE)
    return mix(total + np.uint64(size))
