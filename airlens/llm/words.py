"""Words and their hashes, read from the bytes of whole batches of texts at once.

Texts are UTF-8, whose non-ASCII characters have no ASCII bytes, so a word pattern that
only names ASCII characters can be applied to bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer document is handled alone.
PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C1F
_UNSIGNED = np.uint64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII digits, lower-case letters and all non-ASCII characters.
LETTERS = np.zeros(256, bool)
LETTERS[ord("0") : ord("9") + 1] = LETTERS[ord("a") : ord("z") + 1] = LETTERS[0x80:] = True


class Words(NamedTuple):
    hashes: np.ndarray  #: of each word
    bounds: np.ndarray  #: document d has the words bounds[d]:bounds[d + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, each to another."""
    x = (x ^ (x >> _UNSIGNED(32))) * _UNSIGNED(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _UNSIGNED(32))) * _UNSIGNED(0xD6E8FEB86659FD93)
    return x ^ (x >> _UNSIGNED(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _UNSIGNED(_BASE))


class Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.multiply.accumulate(np.r_[_UNSIGNED(1), np.full(n - 1, base, np.uint64)])
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


POWERS = Powers()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most limit bytes together, or of one document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which range_hashes() takes the hash of any byte range."""
    up, down = POWERS.first(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return sums, down


def range_hashes(prefix: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums, down = prefix
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """The lower-cased words of each document; kind marks the bytes that words consist of."""
    data = LOWER[data]
    starts, ends = word_ranges(data, offsets, kind)
    return Words(range_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets))


def word_ranges(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    return starts, np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of consecutive words; shorter input has none."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _UNSIGNED(_BASE) + hashes[k : k + n]
    return mix(total)
