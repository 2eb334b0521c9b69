"""Passages that stand more than once in a corpus, to the word, and the texts without them.

A window is a fixed number of consecutive words.  Each window has a minimiser: of all its shorter word sequences the one
with the smallest hash.  Neighbouring windows mostly share it, and such a run of windows is one string of words.  Equal
windows have equal minimisers, so strings only need comparing within the bucket of their minimiser:

1. Minimisers are counted.  A window can only repeat if its minimiser occurs twice, so all other strings stay where they are.
2. The remaining strings travel to their buckets.  Equal strings travel as one, with their number.
3. A bucket with very many different strings (a passage of a third of all documents, between other words each time) is split: its
   strings are cut into single windows, each with a bucket of its own.
4. In a bucket the windows are sorted by their words, which counts each exactly.
5. The repeated stretches go back to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import saved
from tablework.llm.text import AS_IS, Words, mix, words

WINDOW, MINIMISER = 35, 8
#: Different strings in a bucket from which it is split.
SPLIT_STRINGS = 2_000
#: Words that are sorted at once.
WORDS_PER_SORT = 1 << 20


def _compact(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one blank after each, and where each word starts there (and the end)."""
    lengths = found.ends - found.starts + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    data = found.data[np.minimum(np.repeat(found.starts - starts[:-1], lengths) + np.arange(starts[-1]), max(len(found.data) - 1, 0))]
    data[starts[1:] - 1] = 32
    return data, starts


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[starts[i]:ends[i]]``, which may overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    taken = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.binary())


def _runs(found: Words, window: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser hash, first word and number of windows of each run of windows that share a minimiser."""
    h = found.hashes()
    n = len(h) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = np.zeros(len(h) - part + 1, np.uint64)
    for j, factor in enumerate(mix(np.arange(1, part + 1, dtype=np.uint64)) | np.uint64(1)):
        joined += h[j:j + len(joined)] * factor
    joined = mix(joined)
    text = np.repeat(np.arange(len(found)), np.diff(found.bounds))
    first = np.flatnonzero(text[:n] == text[window - 1:])
    at = first + np.lib.stride_tricks.sliding_window_view(joined, window - part + 1)[first].argmin(1)
    opens = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])[:len(at)])
    return joined[at[opens]], first[opens], np.diff(np.concatenate([opens, [len(at)]]))


def _minimisers(window: int, part: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), case=AS_IS):
                keys, first, _ = _runs(found, window, part)
                offsets = np.searchsorted(first, found.bounds).astype(np.int32)
                rows = batch.slice(found.first_row, len(found))
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("print"), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64)))], ["id", "print", "keys"])

    return run


def _strings(window: int, part: int) -> Callable:
    """The strings of each text whose minimiser is among its ``often`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), case=AS_IS):
                keys, first, n = _runs(found, window, part)
                rows = batch.slice(found.first_row, len(found))
                text = np.searchsorted(found.bounds, first, "right") - 1
                # a text's own list: hashes are told apart by text with one more hash
                often = rows.column("often")
                wanted = mix(often.flatten().to_numpy().view(np.uint64)) + pc.list_parent_indices(often).to_numpy().astype(np.uint64)
                chosen = np.isin(mix(keys) + text.astype(np.uint64), wanted)
                keys, first, n, text = keys[chosen], first[chosen], n[chosen], text[chosen]
                data, starts = _compact(found)
                at = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(at), rows.column("print").take(at), pa.array((first - found.bounds[text]).astype(np.int64)), pa.array(keys.view(np.int64)),
                     _cut(data, starts[first], starts[first + n + window - 1] - 1)], ["id", "print", "first", "key", "string"])

    return run


def _single_windows(window: int) -> Callable:
    """Each window of the strings, with a hash of all its words as its bucket, and the string it is ``of``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("string"), case=AS_IS):
                keys, first, _ = _runs(found, window, window)
                text = np.searchsorted(found.bounds, first, "right") - 1
                rows = batch.slice(found.first_row, len(found)).take(pa.array(text))
                data, starts = _compact(found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), rows.column("hash"), pa.array((first - found.bounds[text]).astype(np.int64)), pa.array(keys.view(np.int64)),
                     _cut(data, starts[first], starts[first + window] - 1), rows.column("n")], ["of_key", "of_hash", "first", "key", "string", "n"])

    return run


def _ranks(strings: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of strings of words: string, place in it, and a number that equal windows share.

    Sequences of twice the length are numbered by sorting pairs of numbers, so no two different windows share one.
    """
    parts = pc.split_pattern(strings.cast(pa.string()), " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    rank = parts.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    length = 1
    while length < window:
        step = min(length, window - length)
        rank = np.unique((rank[:-step] << 32) | rank[step:], return_inverse=True)[1]
        length += step
    text = np.repeat(np.arange(len(strings)), np.diff(offsets))
    first = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:])
    return text[first], first - offsets[text[first]], rank[first]


def _repeated(window: int) -> Callable:
    """Which words of each string lie in windows that occur twice or more; whole buckets are sorted together."""

    def sort(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        text, at, rank = _ranks(rows["string"].combine_chunks(), window)
        often = np.bincount(rank, weights=rows["n"].to_numpy()[text])[rank] > 1
        text, at = text[often], at[often]
        joins = (text[1:] == text[:-1]) & (at[1:] <= at[:-1] + window)
        opens = np.flatnonzero(np.concatenate([[True], ~joins])[:len(text)])
        closes = np.concatenate([opens[1:], [len(text)]])[:len(opens)] - 1
        spans = pa.StructArray.from_arrays([pa.array(at[opens]), pa.array(at[closes] + window)], ["a", "b"])
        offsets = np.searchsorted(text[opens], np.arange(len(rows) + 1)).astype(np.int32)
        out = pa.RecordBatch.from_arrays([rows["key"].combine_chunks(), rows["hash"].combine_chunks(), pa.ListArray.from_arrays(offsets, spans)], ["key", "hash", "spans"])
        return out.filter(pc.greater(pc.list_value_length(out.column("spans")), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if size >= WORDS_PER_SORT:
                later = np.flatnonzero(batch.column("key").to_numpy() != held[-1].column("key")[-1].as_py())
                if len(later):
                    yield sort(pa.Table.from_batches([*held, batch.slice(0, later[0])]))
                    held, size, batch = [], 0, batch.slice(later[0])
            if len(batch):
                held.append(batch)
                size += pc.sum(pc.count_substring(batch.column("string"), b" ")).as_py() + len(batch)
        if held:
            yield sort(pa.Table.from_batches(held))

    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column("text"), case=AS_IS):
            rows = batch.slice(found.first_row, len(found))
            spans = rows.column("spans")
            change = np.zeros(len(found.starts) + 1, np.int64)
            base = found.bounds[pc.list_parent_indices(spans).to_numpy()]
            inner = spans.flatten()
            np.add.at(change, base + inner.field("a").to_numpy(), 1)
            np.add.at(change, base + inner.field("b").to_numpy(), -1)
            stays = np.cumsum(change)[:-1] == 0
            upto = np.concatenate([[0], np.cumsum(stays)])[found.bounds]
            kept = Words(0, found.data, found.starts[stays], found.ends[stays], upto)
            data, starts = _compact(kept)
            n_words, n_kept = np.diff(found.bounds), np.diff(upto)
            text = _cut(data, starts[upto[:-1]], np.maximum(starts[upto[1:]] - 1, starts[upto[:-1]]))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n_words), pa.array(n_words - n_kept), text], ["id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, window: int = WINDOW, minimiser: int = MINIMISER,
                              split_strings: int = SPLIT_STRINGS) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_removed`` and ``kept``, its other words with a blank between any two.

    A word goes if it lies in a window whose words also start anywhere else, in the same text or another; all of these places
    lose it.  Words are runs of characters other than blanks and line breaks, compared as they are.  Texts with fewer words
    than a window stay whole; NULL and empty texts have none.  Repeated rows count as documents, so they lose
    their windows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("print"), F.col(text_column).alias("text"))
    same = lambda other: docs["id"].eqNullSafe(other["id"]) & (docs["print"] == other["print"])

    keys = saved(docs.mapInArrow(_minimisers(window, minimiser), f"id {kind}, print bigint, keys array<bigint>").where("size(keys) > 0"), "minimisers")
    often = keys.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = keys.select("id", "print", F.explode(F.array_distinct("keys")).alias("key")).join(often, "key").groupBy("id", "print").agg(F.collect_set("key").alias("often"))
    strings = saved(docs.join(wanted, same(wanted)).select(docs["id"], docs["print"], "text", "often").mapInArrow(
        _strings(window, minimiser), f"id {kind}, print bigint, first bigint, key bigint, string binary").withColumn("hash", F.xxhash64("string")), "strings")

    unique = saved(strings.groupBy("key", "hash", "string").agg(F.count("*").alias("n")), "unique_strings")
    large = saved(unique.groupBy("key").agg(F.count("*").alias("strings")).where(F.col("strings") > split_strings).select("key"), "large_buckets")
    single = unique.join(large, "key", "left_semi").select(*unique.columns).mapInArrow(
        _single_windows(window), "of_key bigint, of_hash bigint, first bigint, key bigint, string binary, n bigint").withColumn("hash", F.xxhash64("string"))
    buckets = unique.join(large, "key", "left_anti").select(*unique.columns).unionByName(single.groupBy("key", "hash", "string").agg(F.sum("n").alias("n")))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = saved(buckets.repartition(n, "key").sortWithinPartitions("key").mapInArrow(
        _repeated(window), "key bigint, hash bigint, spans array<struct<a: bigint, b: bigint>>"), "repeated")

    moved = F.transform("spans", lambda s: F.struct((F.col("first") + s["a"]).alias("a"), (F.col("first") + s["b"]).alias("b")))
    of_split = single.select("of_key", "of_hash", "first", "key", "hash").join(found, ["key", "hash"]).groupBy("of_key", "of_hash").agg(F.flatten(F.collect_set(moved)).alias("spans"))
    spans = strings.select("id", "print", "first", "key", "hash").join(found.unionByName(of_split.withColumnsRenamed({"of_key": "key", "of_hash": "hash"})), ["key", "hash"])
    spans = spans.groupBy("id", "print").agg(F.flatten(F.collect_set(moved)).alias("spans"))
    marked = docs.join(spans, same(spans), "left").select(
        docs["id"], "text", F.coalesce("spans", F.array().cast("array<struct<a: bigint, b: bigint>>")).alias("spans"))
    return marked.mapInArrow(_without_spans, f"id {kind}, n_words bigint, n_removed bigint, kept binary").withColumn("kept", F.col("kept").cast("string"))
