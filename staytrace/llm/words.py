"""Words of UTF-8 text columns, found and hashed for a whole Arrow batch at once.

A word is a run of bytes other than the space and the control characters tab to
carriage return.  All functions are pure array code that takes many times the bytes of a
block, so callers go through :func:`blocks`; hashes of a text longer than a block are made
piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, BLOCK_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding at most ``size`` bytes each, or a single longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


class Words:
    """The words of a block of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends``
    are byte positions in ``padded``, which holds one space around every text, so
    position ``p`` of text ``i`` is byte ``p - text_start[i]`` of that text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.padded = np.insert(_LOWER[data] if lower else data, offsets, 0x20)
        self.text_start = offsets[:-1] + np.arange(1, len(offsets))
        inside = np.diff((~_SPACE[self.padded]).view(np.int8))
        self.starts = np.flatnonzero(inside == 1) + 1
        self.ends = np.flatnonzero(inside == -1) + 1
        self.first = np.append(np.searchsorted(self.starts, self.text_start), len(self.starts))

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of each byte range given; ranges are in order and apart."""
        if len(self.padded) > 2 * BLOCK_BYTES:
            return self._hashes_by_piece(self.starts if starts is None else starts, self.ends if ends is None else ends)
        if not hasattr(self, "_sums"):
            up, _ = powers(len(self.padded) + 1)
            self._sums = np.zeros(len(self.padded) + 1, np.uint64)
            np.cumsum(_BYTE[self.padded] * up[:len(self.padded)], out=self._sums[1:])
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        _, down = powers(len(self.padded) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def _hashes_by_piece(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The same hashes, with sums over one piece of the bytes at a time."""
        up, down = powers(BLOCK_BYTES + 1)
        total = np.zeros(len(starts), np.uint64)
        for low in range(0, len(self.padded), BLOCK_BYTES):
            piece = self.padded[low:low + BLOCK_BYTES]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE[piece] * up[:len(piece)], out=sums[1:])
            a, b = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + len(piece))
            begin, end = np.maximum(starts[a:b] - low, 0), np.minimum(ends[a:b] - low, len(piece))
            part = (sums[end] - sums[begin]) * down[begin]
            # A range begun in an earlier piece goes on with higher powers.
            for i in np.flatnonzero(starts[a:b] < low).tolist():
                part[i:i + 1] *= np.uint64(pow(_BASE, low - int(starts[a + i]), 1 << 64))
            total[a:b] += part
        return mix(total + (ends - starts).astype(np.uint64))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + count]
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; a text
    without words has none.
    """
    hashes = words.hashes()
    shingles = windows(hashes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(shingles[a:b - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield windows(hashes[a:b], b - a) if b > a else hashes[:0]
