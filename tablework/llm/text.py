"""Words of whole Arrow text columns, found and hashed with array operations.

Texts are UTF-8 bytes, and every separator is an ASCII byte, so working on bytes
finds the same words as working on characters.  A column is handled in slices of
about half a megabyte (or one text, if longer), so memory follows the longest
text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
AS_IS = _BYTE.astype(np.uint8)
#: Bytes of words that only blanks and line breaks separate.
SPACED = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Bytes of words made of digits, lower-case letters and anything outside ASCII.
ALPHANUMERIC = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits given."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, ``n`` at least."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_STEP, _STEP_BACK)):
            steps = np.full(max(n, 2 * SLICE_BYTES), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts.

    Text ``i`` is row ``first_row + i`` of its column and has the words
    ``bounds[i]`` up to ``bounds[i + 1]``; ``starts`` and ``ends`` are byte
    positions in ``data``, the texts one after the other (lower-cased, unless asked otherwise).
    """

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, equal for equal words."""
        n = len(self.data)
        powers, inverses = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])


def slices(column: pa.Array, step: int = SLICE_BYTES, case: np.ndarray = LOWER) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes (each replaced by ``case``) and text bounds of each slice; a null text is empty."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + step, "right")) - 1)
        yield first, case[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        first = last


def words(column: pa.Array, alphabet: np.ndarray = SPACED, case: np.ndarray = LOWER) -> Iterator[Words]:
    """The words of every text of a column: longest runs of bytes in ``alphabet`` after lower-casing A-Z (``AS_IS``: unchanged)."""
    for first, data, offsets in slices(column, case=case):
        inside = alphabet[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        opens[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
        closes[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
        starts = np.flatnonzero(opens)
        yield Words(first, data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))
