"""Benchmark passages inside documents, found by Wu-Manber search over words.

The search strings are all windows of ``WINDOW`` consecutive words of the benchmark items; an item
with fewer words is one string.  For strings of one length, a shift table says how far the last
``BLOCK`` words read allow the search to jump: a block in no string rules out every position it
touches.  Where no jump is allowed, the block's hash picks the strings that end with it, and all
their words are compared.  Neighbouring strings share most words and blocks, so both are kept once: a
megabyte of benchmark text takes about ten of search tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import fresh_path
from tablework.llm.text import ALPHANUMERIC, mix, words
from tablework.sinks.paths import remove_own

WINDOW, BLOCK = 13, 3
#: Documents are searched in stretches of so many words side by side.
STRETCH = 96
#: Bytes of benchmark text whose search tables a task holds at once.
BYTES_PER_PASS = 16 << 20
#: Places in a shift table for each word of the strings.
PLACES = 8


def _block_hash(h: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each position."""
    out = np.zeros(len(at), np.uint64)
    for j in range(size):
        out = mix(out + h[at - j])
    return out


class Strings:
    """Search strings of one length, each with the items that contain it."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        """``words``: hashes of all items' words; ``starts`` and ``items``: where in them each string begins, and whose it is."""
        self.words, self.length, self.block = words, length, min(BLOCK, length)
        same = _block_hash(words, starts + length - 1, length)
        order = np.lexsort((items, same))
        starts, items, same = starts[order], items[order], same[order]
        new = np.concatenate([[True], same[1:] != same[:-1]])
        other = new | np.concatenate([[True], items[1:] != items[:-1]])
        firsts = np.flatnonzero(new)
        self.starts = starts[firsts]
        self.items, self.item_bounds = items[other], np.append(np.cumsum(other)[firsts] - 1, np.count_nonzero(other))
        ends = _block_hash(words, self.starts + length - 1, self.block)
        self.order = np.argsort(ends, kind="stable")
        self.ends = ends[self.order]
        self.mask = np.uint64((1 << max(12, math.ceil(math.log2(PLACES * len(words) + 1)))) - 1)
        self.shifts = np.full(int(self.mask) + 1, min(length - self.block + 1, 255), np.uint8)
        for j in range(self.block - 1, length):  # smaller jumps come later and stay
            self.shifts[(_block_hash(words, self.starts + j, self.block) & self.mask).astype(np.int64)] = min(length - 1 - j, 255)

    def size(self) -> int:
        """Bytes of all tables."""
        return sum(x.nbytes for x in vars(self).values() if isinstance(x, np.ndarray))

    def find(self, h: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and string of every occurrence in texts with these word hashes."""
        sizes = np.maximum(0, np.diff(bounds) - self.length + 1)
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = bounds[text] + self.length - 1 + nth * STRETCH
        until = np.minimum(at + STRETCH, bounds[text + 1])
        found = []
        while len(at):
            ends = _block_hash(h, at, self.block)
            jump = self.shifts[(ends & self.mask).astype(np.int64)]
            here = jump == 0
            if here.any():
                low, high = np.searchsorted(self.ends, ends[here], "left"), np.searchsorted(self.ends, ends[here], "right")
                n = high - low
                string = self.order[np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]
                start = np.repeat(at[here] - self.length + 1, n)
                for j in range(self.length):
                    same = h[start + j] == self.words[self.starts[string] + j]
                    start, string = start[same], string[same]
                found.append((start, string))
            at = at + np.maximum(jump, 1)
            going = at < until
            at, until = at[going], until[going]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def search_strings(texts: pa.Array, ids: np.ndarray, window: int) -> list[Strings]:
    """The search strings of benchmark items, by length."""
    hashes, sizes, items = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for found in words(texts, ALPHANUMERIC):
        hashes.append(found.hashes())
        sizes.append(np.diff(found.bounds))
        items.append(ids[found.first_row:found.first_row + len(found)])
    all_words, sizes, items = (np.concatenate(x) for x in (hashes, sizes, items))
    begins, out = np.cumsum(sizes) - sizes, []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        own = sizes >= window if length == window else sizes == length
        n = sizes[own] - length + 1
        starts = np.arange(n.sum()) + np.repeat(begins[own] - (np.cumsum(n) - n), n)
        if length < window:  # short items are few: their words alone
            own_words = all_words[(starts[:, None] + np.arange(length)).ravel()]
            out.append(Strings(own_words, np.arange(len(starts)) * length, items[own], length))
        else:
            out.append(Strings(all_words, starts, np.repeat(items[own], n), length))
    return out


def _search(tables, last: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, masks, items = [], [], [], []
            earlier, known = batch.column("mask"), batch.column("items")
            for found in words(batch.column("text"), ALPHANUMERIC):
                h, bounds = found.hashes(), found.bounds
                cover = np.zeros(len(h) + 1, np.int64)
                pairs = [np.empty((2, 0), np.int64)]
                for strings in tables.value:
                    start, string = strings.find(h, bounds)
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + strings.length, -1)
                    n = strings.item_bounds[string + 1] - strings.item_bounds[string]
                    nth = np.arange(n.sum()) + np.repeat(strings.item_bounds[string] - (np.cumsum(n) - n), n)
                    pairs.append(np.stack([np.repeat(np.searchsorted(bounds, start, "right") - 1, n), strings.items[nth]]))
                hit = np.cumsum(cover[:-1]) > 0
                pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
                cuts = np.searchsorted(pairs[0], np.arange(len(found) + 1))
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    row, mask, ids = found.first_row + i, hit[a:b], pairs[1][cuts[i]:cuts[i + 1]]
                    if earlier[row].is_valid:
                        mask = mask | np.unpackbits(np.frombuffer(earlier[row].as_py(), np.uint8), count=b - a).astype(bool)
                    if known[row].is_valid:
                        ids = np.union1d(ids, np.array(known[row].as_py(), np.int64))
                    counts.append(b - a)
                    hits.append(int(np.count_nonzero(mask)))
                    masks.append(np.packbits(mask).tobytes() if hits[-1] and not last else None)
                    items.append(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.nulls(len(counts), pa.string()) if last else batch.column("text").cast(pa.string()),
                 pa.array(masks, pa.binary()), pa.array(items, pa.list_(pa.int64())), pa.array(counts, pa.int64()), pa.array(hits, pa.int64())],
                ["id", "text", "mask", "items", "n_words", "n_hit"])

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                      item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Words of each document that lie inside a benchmark passage.

    Returns one row per document: ``id``, ``n_words``, ``n_hit`` (words inside any occurrence of any
    window), ``items`` (sorted ids of the items found) and ``contaminated`` (at least one word in 20 hit).
    NULL or wordless texts and items have no words; items without an id are left out; repeated items count
    once.  Other columns are ignored, whatever their names.  A benchmark of any size is searched for, in
    passes whose tables have a bounded size.
    """
    spark, path = docs.sparkSession, None
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / BYTES_PER_PASS) or 1
    out = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(None).cast("binary").alias("mask"),
                      F.lit(None).cast("array<bigint>").alias("items"))
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    for k in range(passes):
        some = items.where(F.expr(f"pmod(xxhash64(item, text), {passes}) = {k}")).toArrow()
        strings = search_strings(some["text"].combine_chunks(), some["item"].to_numpy(), window)
        tables = spark.sparkContext.broadcast(strings)
        del strings
        out = out.select("id", "text", "mask", "items").mapInArrow(
            _search(tables, k == passes - 1),
            f"id {kind}, text string, mask binary, items array<bigint>, n_words bigint, n_hit bigint")
        if k < passes - 1:  # one pass after another, so that a task holds the tables of one
            earlier, path = path, fresh_path(spark, "searched")
            out.write.parquet(path)
            out = spark.read.schema(out.schema).parquet(path)
            tables.destroy()
            if earlier:
                remove_own(spark, earlier)
    return out.select("id", "n_words", "n_hit", "items", F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"))
