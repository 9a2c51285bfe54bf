"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

The text jobs of this package look at every word of every document.  Doing that
with Python strings costs more than all their other work, so a block of
documents is handled as one byte array: a table maps bytes to their class, word
borders are found where the class changes, and every word gets a polynomial
hash.  Hashes depend only on the word, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
SHINGLE_WORDS = 5

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) * 2 + 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

# Byte classes: 0 separates words.
SPACE_SEPARATED = np.ones(256, np.uint8)
SPACE_SEPARATED[list(_SPACES)] = 0
LETTERS_AND_DIGITS = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    LETTERS_AND_DIGITS[_first:_last + 1] = 1
# Runs of letters, digits and other signs are words of their own: "END!!" is "end", "!!".
RUNS = SPACE_SEPARATED * 3
RUNS[LETTERS_AND_DIGITS == 1] = 1
RUNS[0x30:0x3A] = 2

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, radix in enumerate((_RADIX, _RADIX_INVERSE)):
            steps = np.full(size, radix, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values (quicker here than ``np.unique``, which builds a hash table)."""
    x = np.sort(x)
    keep = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=keep[1:])
    return x[keep]


def text_blocks(texts: pa.Array | pa.ChunkedArray,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first row, bytes, and where each text starts and ends.

    A block holds whole texts; a text longer than ``block_bytes`` is a block of
    its own.  Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               classes: np.ndarray = SPACE_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of a block, and how many words each text has."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    kind = classes[data]
    border = np.empty(len(data), bool)
    border[0] = True
    np.not_equal(kind[1:], kind[:-1], out=border[1:])
    inner = offsets[1:-1]
    border[inner[inner < len(data)]] = True
    border &= kind > 0
    starts = np.flatnonzero(border)
    return starts, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACE_SEPARATED,
                fold: np.ndarray = LOWER_ASCII) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block in order, and how many words each text has."""
    starts, counts = word_spans(data, offsets, classes)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    forward, back = _power_tables(len(data))
    values = np.where(classes > 0, _BYTE_VALUES[fold], np.uint64(0))[data]
    values *= forward[:len(data)]
    return mix(np.add.reduceat(values, starts) * back[starts]), counts


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes, ascending, of a text's runs of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k:n - size + 1 + k] * _FACTORS[k]
    return distinct(mix(total))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int = SHINGLE_WORDS,
                 classes: np.ndarray = SPACE_SEPARATED) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, in row order."""
    for _, data, offsets in text_blocks(texts):
        words, counts = word_hashes(data, offsets, classes)
        end = np.cumsum(counts)
        for first, last in zip(end - counts, end):
            yield shingle_hashes(words[first:last], size)
