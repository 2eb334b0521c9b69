"""Short codes for vectors: each of a few equal parts is replaced by the number of its nearest codebook entry.

Codebooks are learned by rounds of k-means on whole numbers, so every result is exact and the same on any cluster.
A round needn't compare each part with every entry.  With a part goes a list of its ``b`` closest other entries, a lower
bound for the distance to each, in order, and one outer bound for all the rest.  After a round the bounds shrink by how
far the entries have moved.  A part is compared with the entries of its list in turn, until the bounds rule out all that
follow; only if the outer bound doesn't either is it compared with the whole codebook.  Bounds are rounded down, so
whatever they leave open is decided by exact distances.  ``b`` follows from how far the lists were read the round before.

The vectors and their lists are written to the shared folder after each round, and the earlier round's file is deleted.
Only sums per entry reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import fresh_path
from tablework.sinks.paths import remove_own

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Entries on a part's list at first, and at least and at most later.
LISTED, LEAST_LISTED, MOST_LISTED = 8, 2, 24
#: Parts that may be compared with the whole codebook before the lists grow.
OPEN_SHARE = 0.02
#: Components beyond this, once scaled, have no exact squared distances in double precision.
LARGEST = 2**21
ROWS_AT_ONCE = 2048


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and position, and how far each moved since the round before, rounded up."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers between commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part to each entry: all terms are whole numbers below 2**53."""
    return (parts * parts).sum(1)[:, None] - 2 * parts @ entries.T + (entries * entries).sum(1)


@dataclass
class Lists:
    """For each part: its entry, the closest others, a lower bound for each of those and one for all the rest."""

    entry: np.ndarray
    others: np.ndarray
    bounds: np.ndarray
    outer: np.ndarray


def _from_all(parts: np.ndarray, entries: np.ndarray, listed: int) -> tuple[Lists, np.ndarray]:
    """Lists and squared distances of parts that are compared with every entry; ties go to the lower number."""
    d = squared_distances(parts, entries)
    listed = min(listed, len(entries) - 1)
    nearest = d.argmin(1)
    best = d[np.arange(len(d)), nearest]
    d[np.arange(len(d)), nearest] = np.inf
    if listed + 1 < len(entries):
        closest = np.argpartition(d, listed, axis=1)[:, :listed + 1]
        order = np.take_along_axis(d, closest, 1).argsort(1, kind="stable")
        closest = np.take_along_axis(closest, order, 1)
    else:
        closest = d.argsort(1, kind="stable")
    low = np.floor(np.sqrt(np.take_along_axis(d, closest, 1)))  # infinite where there is no further entry
    return Lists(nearest, closest[:, :listed], low[:, :listed], low[:, listed]), best


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, lists: Lists, listed: int) -> tuple[Lists, np.ndarray, np.ndarray]:
    """New lists, squared distances, and how many of its list each part was compared with (one more: with all entries)."""
    rows = np.arange(len(parts))
    others = np.column_stack([lists.entry, lists.others])
    low = np.column_stack([np.zeros(len(parts)), lists.bounds - moved[lists.others]])
    outer = lists.outer - moved.max()
    # no later entry on the list, nor any beyond it, is closer than this
    follows = np.minimum.accumulate(np.column_stack([low, outer])[:, ::-1], axis=1)[:, ::-1]
    exact = np.full(others.shape, np.inf)
    best, winner, read = np.full(len(parts), np.inf), lists.entry.copy(), np.zeros(len(parts), np.int64)
    left = rows
    for k in range(others.shape[1]):
        if not len(left):
            break
        own = others[left, k]
        exact[left, k] = d = ((parts[left] - entries[own]) ** 2).sum(1)
        closer = (d < best[left]) | ((d == best[left]) & (own < winner[left]))
        best[left], winner[left] = np.where(closer, d, best[left]), np.where(closer, own, winner[left])
        read[left] = k
        left = left[best[left] >= np.maximum(follows[left, k + 1], 0) ** 2]
    read[left] = others.shape[1]
    low = np.where(np.isfinite(exact), np.floor(np.sqrt(np.where(np.isfinite(exact), exact, 0))), low)
    low[others == winner[:, None]] = -np.inf  # comes first, and is left out of the list
    order = low.argsort(1, kind="stable")[:, 1:]
    others, low = np.take_along_axis(others, order, 1), np.take_along_axis(low, order, 1)
    if len(left):
        again, best[left] = _from_all(parts[left], entries, others.shape[1])
        winner[left], others[left], low[left], outer[left] = again.entry, again.others, again.bounds, again.outer
    if listed < others.shape[1]:
        outer = np.minimum(outer, low[:, listed])
        others, low = others[:, :listed], low[:, :listed]
    return Lists(winner, others, low, outer), best, read


def _ints(column: pa.ListArray, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype)


def _lists_of(values: np.ndarray) -> pa.ListArray:
    """A list for each row of an array of any dimensions."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * (values.size // max(len(values), 1)), pa.array(values.ravel()))


_STATE = "codes array<smallint>, others array<smallint>, bounds array<int>, outer array<int>, error bigint"
_FAR = 2**30  # a bound of a part for which there is no further entry


def _round(books: Codebooks, listed: int) -> Callable:
    """One pass over the vectors; without lists, or with shorter ones than asked for, every part is compared with all entries."""
    n_parts, n_entries, width = books.entries.shape
    entries = books.entries.astype(np.float64)

    def assign(vectors: np.ndarray, batch: pa.RecordBatch) -> tuple[list[Lists], np.ndarray, np.ndarray]:
        out, errors, histogram = [], np.zeros(len(vectors)), np.zeros(MOST_LISTED + 2, np.int64)
        has_lists = "codes" in batch.schema.names
        if has_lists:
            codes, others, bounds, outer = (_ints(batch.column(c), kind).reshape(len(vectors), n_parts, -1)
                                            for c, kind in (("codes", np.int64), ("others", np.int64), ("bounds", np.float64), ("outer", np.float64)))
            has_lists = others.shape[2] >= listed
        for p in range(n_parts):
            part = vectors[:, p]
            if not has_lists:
                lists, best = _from_all(part, entries[p], listed)
            else:
                before = Lists(codes[:, p, 0], others[:, p], np.where(bounds[:, p] < _FAR, bounds[:, p], np.inf), np.where(outer[:, p, 0] < _FAR, outer[:, p, 0], np.inf))
                lists, best, read = reassign(part, entries[p], books.moved[p], before, listed)
                histogram += np.bincount(np.where(read > others.shape[2], MOST_LISTED + 1, read), minlength=len(histogram))
            out.append(lists)
            errors += best
        return out, errors, histogram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, reads = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64), np.zeros(MOST_LISTED + 2, np.int64)
        schema = None
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                vectors = _ints(batch.column("vector"), np.float64).reshape(len(batch), n_parts, width)
                lists, errors, histogram = assign(vectors, batch)
                reads += histogram
                for p, found in enumerate(lists):
                    np.add.at(sums[p], found.entry, vectors[:, p].astype(np.int64))
                    counts[p] += np.bincount(found.entry, minlength=n_entries)
                within = lambda x: np.clip(x, -_FAR, _FAR).astype(np.int32)
                stack = lambda name: np.stack([getattr(f, name) for f in lists], axis=1)
                columns = [batch.column("id"), batch.column("label"), batch.column("vector"), _lists_of(stack("entry").astype(np.int16)), _lists_of(stack("others").astype(np.int16)),
                           _lists_of(within(stack("bounds"))), _lists_of(within(stack("outer"))), pa.array(errors.astype(np.int64)), pa.nulls(len(batch), pa.list_(pa.int64()))]
                out = pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "codes", "others", "bounds", "outer", "error", "sums"])
                schema = out.schema
                yield out
        if schema is not None:  # one more row for each task: what its vectors add to the codebooks
            totals = np.concatenate([sums.ravel(), counts.ravel(), reads])
            columns = [pa.nulls(1, f.type) for f in schema][:-1] + [_lists_of(totals[None])]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def _next_listed(reads: np.ndarray, listed: int) -> int:
    """The shortest list that leaves few parts to be compared with all entries; twice as long if too many were."""
    if reads[-1] > OPEN_SHARE * reads.sum():
        return min(2 * listed, MOST_LISTED)
    needed = np.flatnonzero(np.cumsum(reads) >= (1 - OPEN_SHARE) * reads.sum())[0]
    return int(np.clip(needed + 1, LEAST_LISTED, listed))


def _moved(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(((after - before).astype(np.float64) ** 2).sum(2)))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None) -> DataFrame:
    """``id``, ``label`` and scaled whole-number ``vector`` of the rows whose vectors are whole.

    A vector is left out if it is NULL or empty, or holds a NULL, NaN, infinite or (beyond 2048) overly large component.
    """
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall(F.col(vector_column), lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    label = F.col(label_column) if label_column else F.lit(None).cast("int")
    return vectors.where(sound & (F.size(vector_column) > 0)).select(F.col(id_column).alias("id"), label.alias("label"), scaled.cast("array<int>").alias("vector"))


def vector_codes(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str | None = None, *,
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable vectors, and the codebooks.

    The codes have a row per vector: ``id``, ``label``, ``codes`` (an entry number for each part) and ``error``, the squared
    distance to the entries.  Codebooks start as the vectors with the smallest ids (of equal ids, the smallest vector
    first); with fewer vectors than ``entries`` they are smaller, and without any there are no codes and None.
    Vectors need one length, a multiple of ``parts``; others are an error.  Repeated rows each have their row, and other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_column, vector_column, label_column)
    start = rows.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    if not start:
        return rows.select("id", "label", F.array().cast("array<smallint>").alias("codes"), F.lit(0).cast("bigint").alias("error")), None
    length = len(start[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    same = F.when(F.size("vector") == length, F.col("vector")).otherwise(F.raise_error(F.lit(f"a vector hasn't {length} components")).cast("array<int>"))
    rows = rows.withColumn("vector", same)
    first = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    books, listed, path = Codebooks(first, np.zeros(first.shape[:2])), min(LISTED, len(start) - 1), None
    schema = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, vector array<int>, {_STATE}, sums array<bigint>"
    for k in range(rounds + 1):  # the last pass only assigns
        earlier, path = path, fresh_path(spark, "codes")
        rows.mapInArrow(_round(books, listed), schema).write.parquet(path)
        done = spark.read.schema(schema).parquet(path)
        rows = done.where("sums IS NULL").drop("error", "sums")
        if earlier:
            remove_own(spark, earlier)
        if k == rounds:
            break
        totals = done.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
        flat = np.zeros(first.size + first[..., 0].size + MOST_LISTED + 2, np.int64)
        flat[[r["at"] for r in totals]] = [r.n for r in totals]
        sums, counts, reads = np.split(flat, [first.size, first.size + first[..., 0].size])
        sums, counts = sums.reshape(first.shape), counts.reshape(first.shape[:2])
        after = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books.entries)
        books = Codebooks(after, _moved(books.entries, after))
        listed = _next_listed(reads, listed) if reads.sum() else listed
    return done.where("sums IS NULL").select("id", "label", "codes", "error"), books


def label_errors(codes: DataFrame) -> DataFrame:
    """The codes with ``label_error``, the sum of all errors of their label; NULL is a label too."""
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
