"""Whole batches of UTF-8 text as numpy byte arrays.

The operators that hash words, lines or windows of every document work on one
contiguous byte array per block of documents instead of on Python strings. A
block holds a few megabytes, so memory stays bounded however many rows an
Arrow batch carries; a longer document makes up a block alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

# Multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def is_white(data: np.ndarray) -> np.ndarray:
    """Marks the ASCII white space bytes: blank, and tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; no other letter changes."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows as (first row, row after the last, bytes, offsets); null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class RangeHasher:
    """Hashes of any byte ranges of a block, from one running polynomial sum."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)
        self._table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self._sums = np.zeros(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Take the bytes whose ranges ``of`` hashes from now on."""
        self.load_values(self._table[data])

    def load_values(self, data: np.ndarray) -> None:
        """Take a sequence of 64-bit values, such as word hashes, instead of bytes."""
        if len(self._powers) <= len(data):
            size = max(BLOCK_BYTES, len(data)) + 1
            for name, factor in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each range; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))

    def without(self, starts: np.ndarray, ends: np.ndarray, holes: np.ndarray, widths: np.ndarray | int = 1) -> np.ndarray:
        """The hash that ``of`` gives each range once the ``widths`` values from ``holes`` on are taken out of it."""
        before = self._sums[holes] - self._sums[starts]
        after = (self._sums[ends] - self._sums[holes + widths]) * self._inverses[widths]
        return mix((before + after) * self._inverses[starts] + (ends - starts - widths).astype(np.uint64))

    def grams(self, width: int) -> np.ndarray:
        """Hashes of all ranges of one width, by their start."""
        found = (self._sums[width:] - self._sums[:-width]) * self._inverses[: len(self._sums) - width]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row of all words (runs without white space) of a block."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~is_white(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def counts_by_row(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """How often each row number occurs."""
    return np.bincount(rows, minlength=n_rows).astype(np.int64)


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of one row, with the index of each window's first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    whole = np.flatnonzero(rows[:count] == rows[width - 1 :])
    return mix(total[whole]), whole
