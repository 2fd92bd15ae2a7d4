"""Vectorized word and window fingerprints of Arrow text columns.

Texts are UTF-8 bytes; a word is a longest run of bytes other than space and
``\\t \\n \\v \\f \\r``.  Fingerprints are 64-bit polynomials taken from prefix
sums, so a word or a window of any number of words costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds memory; one longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class WordSlice:
    """The words of consecutive texts: text ``first_row + i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    _sums: np.ndarray | None = None

    def windows(self, starts: np.ndarray, length) -> np.ndarray:
        """Fingerprints of the ``length`` words from each start; equal for equal word sequences only."""
        if self._sums is None:
            n = len(self.hashes)
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(self.hashes * _power_table(_WINDOW_BASE, n), out=self._sums[1:])
        sums = self._sums[starts + length] - self._sums[starts]
        length_salt = np.asarray(length, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
        return mix(sums * _power_table(_inverse(_WINDOW_BASE), len(self._sums))[starts] + length_salt)


def word_slices(texts: pa.Array, lower: bool = False) -> Iterator[WordSlice]:
    """Cut a string array into slices of hashed words; a null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield _slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], lower)
        row = end


def _slice(row: int, text: np.ndarray, offsets: np.ndarray, lower: bool) -> WordSlice:
    n = len(text)
    space = _SPACE[text]
    after_space = np.ones(n + 1, dtype=bool)
    after_space[1:] = space
    after_space[offsets] = True
    starts = np.flatnonzero(after_space[:n] & ~space)
    before_space = np.ones(n + 1, dtype=bool)
    before_space[:n] = space
    before_space[offsets] = True
    ends = np.flatnonzero(before_space[1:] & ~space) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    letters = (_LOWER[text] if lower else text).astype(np.uint64) + np.uint64(1)
    np.cumsum(letters * _power_table(_WORD_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_inverse(_WORD_BASE), n + 1)[starts])
    return WordSlice(row, np.searchsorted(starts, offsets), hashes)
