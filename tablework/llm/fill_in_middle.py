"""Fill-in-the-middle training text: a prefix, a middle and a suffix of each document, put in another order.

A text is a row of units, by default a run of letters or any other single character, and is cut between two of them.
It is divided into blocks of a fixed number of bytes.  A Fenwick tree over the blocks holds how many units and how many
characters start in each; walking down the tree finds the block of a cut, and only that block is then searched for
the byte.  So a cut in a very long text takes a step per doubling of its length and one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.text import AS_IS, slices

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
_STARTS_CHARACTER = (_BYTE & 0xC0) != 0x80


class BlockCounts:
    """A Fenwick tree over blocks: node ``i`` holds the sums of the ``i & -i`` blocks that end with block ``i``."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts``: a row for each block and a column for each thing counted."""
        self.size = len(counts)
        sums = np.zeros((self.size + 1, counts.shape[1]), np.int64)
        np.cumsum(counts, axis=0, out=sums[1:])
        nodes = np.arange(self.size + 1)
        self.tree = sums - sums[nodes - (nodes & -nodes)]

    def descend(self, column: int, wanted: int) -> tuple[int, np.ndarray]:
        """The block that holds the ``wanted``-th thing of ``column`` (from 0), and the sums of all blocks before it."""
        block, before = 0, np.zeros(self.tree.shape[1], np.int64)
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            if block + step <= self.size and before[column] + self.tree[block + step, column] <= wanted:
                block += step
                before = before + self.tree[block]
        return block, before


class Units:
    """Where the units and characters of one UTF-8 text start."""

    def __init__(self, data: np.ndarray) -> None:
        letter = _LETTER[data]
        self.characters = _STARTS_CHARACTER[data]
        self.units = self.characters.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        self.n = int(np.count_nonzero(self.units))
        self.bytes = len(data)
        firsts = np.arange(0, self.bytes, BLOCK_BYTES)
        both = (self.units, self.characters)
        self.blocks = BlockCounts(np.stack([np.add.reduceat(x, firsts, dtype=np.int64) for x in both], axis=1) if self.bytes else np.zeros((0, 2), np.int64))

    def cut(self, n_units: int) -> tuple[int, int]:
        """Bytes and characters before the end of the first ``n_units`` units."""
        block, (units, characters) = self.blocks.descend(0, n_units)
        first = block * BLOCK_BYTES
        if first >= self.bytes:
            return self.bytes, int(characters)
        at = int(np.flatnonzero(self.units[first:first + BLOCK_BYTES])[n_units - units])
        return first + at, int(characters) + int(np.count_nonzero(self.characters[first:first + at]))


@dataclass(frozen=True)
class Shares:
    """How many of a hundred documents stay plain, and how many of the others put the suffix first."""

    plain: int = 10
    suffix_first: int = 20


def _rearranged(key: object, data: np.ndarray, seed: str, shares: Shares) -> tuple[int, str, int | None, int | None, bytes]:
    text, units = data.tobytes(), Units(data)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    h = [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]
    if not text or h[2] % 100 >= 100 - shares.plain or any(m.encode() in text for m in MARKERS):
        return units.n, "plain", None, None, text
    low, high = sorted(x % (units.n + 1) for x in h[:2])
    (a, a_chars), (b, b_chars) = units.cut(low), units.cut(high)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = (x.encode() for x in MARKERS)
    if h[3] % 100 < shares.suffix_first:
        return units.n, "spm", a_chars, b_chars - a_chars, b"".join((s, suffix, p, prefix, m, middle))
    return units.n, "psm", a_chars, b_chars - a_chars, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, seed: str = "1", shares: Shares = Shares()) -> DataFrame:
    """One row per document: ``id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle); the cuts
    and the form follow from a hash of ``seed`` and the id, so reruns agree.  Empty texts and those that hold a marker
    stay plain; a NULL text is empty, a NULL id counts as empty text.  Repeated rows give equal rows.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in slices(batch.column(1), case=AS_IS):
                own = ids.slice(first, len(offsets) - 1)
                rows = [_rearranged(key, data[a:b], seed, shares) for key, a, b in zip(own.to_pylist(), offsets, offsets[1:])]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                    ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return rows.withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """The document's text, put together again from ``output`` and ``form``."""
    parts = F.split(output, "|".join(MARKERS), -1)  # no rearranged text holds a marker of its own
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
