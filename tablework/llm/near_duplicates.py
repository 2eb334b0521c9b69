"""Near-duplicate documents by SetSketch registers, checked on their full shingle sets.

1. Each document becomes the set of its distinct word shingles.  Documents with equal sets form
   one class, and only the smallest id of a class goes on.
2. A sketch keeps, for each of ``REGISTERS`` hash functions, the smallest exponential value over
   the set on a truncated logarithmic scale.  Sketches of unions are the maxima of sketches, and
   equal registers become likelier as sets overlap more.
3. Documents meet where a band of registers agrees.  Within such a bucket the joint likelihood of
   two sketches estimates their similarity, and likely neighbours are linked.
4. Linked documents form clusters.  Inside a cluster the full shingle sets decide every link.

Large buckets and clusters are cut into parts of bounded size.  All parts share the group's
smallest document.  Whatever isn't connected to it meets the rest of the group again where their
rarest shingles agree: two similar sets always share one of these, so the cut loses no link, and
pages that have only a site's template in common don't meet.  Bands find a pair at similarity 0.75
with a probability above 0.999999.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablework.llm.components import connected_components
from tablework.llm.storage import saved
from tablework.llm.text import Words, mix, words

BANDS, BAND_SIZE = 40, 4
REGISTERS = BANDS * BAND_SIZE
BASE, RATE = 1.001, 20.0
#: An estimate strays from the true similarity by more than this about once in 100,000 pairs.
SLACK = 0.15
#: Sketches, and shingles, that one part of a group holds.
SKETCHES_PER_PART, SHINGLES_PER_PART = 2_000, 2_000_000
#: Sketches, and shingles, that one comparison task holds.
SKETCHES_PER_TASK, SHINGLES_PER_TASK = 8_000, 2_000_000

_random = np.random.default_rng(7)
_FACTORS = (_random.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1))[:, None]
_BAND_SALT = _random.integers(1, 2**63, BANDS, dtype=np.uint64)


def _shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    h = found.hashes()
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for j in range(size):
        joined += h[j:j + len(joined)] * factors[j]
    joined = mix(joined)
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        if b - a >= size:
            yield np.unique(joined[a:b - size + 1])
        elif b > a:
            yield mix(np.array([(h[a:b] * factors[:b - a]).sum() + np.uint64(b - a)]))
        else:
            yield h[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[None, i:i + 2048] * _FACTORS).min(axis=1), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 65535).astype(np.uint16)


def similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of one set to others, from registers and set sizes.

    A register is larger in set U with probability u - vJ, larger in V with v - uJ and equal with J,
    where u and v are the shares of the set sizes in their sum.  The best J solves a quadratic.
    """
    above, below = (others < one).sum(1), (others > one).sum(1)
    equal = REGISTERS - above - below
    u = size / (size + sizes)
    v = 1 - u
    b = equal * (u * u + v * v) + above * v * v + below * u * u
    root = np.sqrt(np.maximum(b * b - 4 * REGISTERS * equal * (u * v) ** 2, 0))
    return np.minimum((b - root) / (2 * REGISTERS * u * v), np.minimum(u, v) / np.maximum(u, v))


def _sketch_batches(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, registers = [], ([], []), [], []
            for found in words(batch.column(1)):
                for s in _shingle_sets(found, size):
                    counts.append(len(s))
                    keys[0].append(s.sum(dtype=np.uint64))
                    keys[1].append(mix(s ^ _BAND_SALT[0]).sum(dtype=np.uint64))
                    if len(s):
                        r = sketch(s)
                        registers.append(r.tobytes())
                        bands.append(mix(r.view(np.uint64) ^ _BAND_SALT).view(np.int64))
                    else:
                        registers.append(None)
                        bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *(pa.array(np.array(k, np.uint64).view(np.int64)) for k in keys),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(registers, pa.binary())],
                ["id", "n_shingles", "key1", "key2", "bands", "registers"])

    return run


def _link(ids: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest id that each row reaches through similar rows.  Rows already reached aren't compared again."""
    rest, root = np.argsort(ids, kind="stable"), ids.copy()
    while len(rest):
        queue, first, rest = [rest[0]], ids[rest[0]], rest[1:]
        while queue and len(rest):
            near = similar(queue.pop(), rest)
            root[rest[near]] = first
            queue.extend(rest[near])
            rest = rest[~near]
    return root


def _by_sketch(threshold: float) -> Callable:
    def prepare(rows: pa.Table) -> Callable:
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes = rows["n_shingles"].to_numpy()

        def within(members: np.ndarray) -> Callable:
            r, n = registers[members], sizes[members]
            return lambda i, others: similarity(r[i], n[i], r[others], n[others]) >= threshold - SLACK

        return within

    return prepare


def _by_shingles(percent: int, size: int) -> Callable:
    def prepare(rows: pa.Table) -> Callable:
        sets = [s for found in words(rows["text"].combine_chunks()) for s in _shingle_sets(found, size)]

        def within(members: np.ndarray) -> Callable:
            n = np.array([len(sets[m]) for m in members])
            values, codes = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
            ends = np.cumsum(n)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                marked = np.zeros(len(values), bool)
                marked[codes[ends[i] - n[i]:ends[i]]] = True
                near = np.minimum(n[i], n[others]) * 100 >= percent * np.maximum(n[i], n[others])
                for k in np.flatnonzero(near):
                    j = others[k]
                    both = np.count_nonzero(marked[codes[ends[j] - n[j]:ends[j]]])
                    near[k] = 100 * both >= percent * (n[i] + n[j] - both)
                return near

            return similar

        return within

    return prepare


def _compare(placed: DataFrame, payload: DataFrame, prepare: Callable, tasks: int) -> DataFrame:
    """Link the rows of each (grp, part), many of them in one task."""

    def run(rows: pa.Table) -> pa.Table:
        within = prepare(rows)
        group, part, ids = (rows[c].to_numpy() for c in ("grp", "part", "id"))
        order = np.lexsort((part, group))
        breaks = np.flatnonzero((np.diff(group[order]) != 0) | (np.diff(part[order]) != 0)) + 1
        root = ids.copy()
        for members in np.split(order, breaks):
            root[members] = _link(ids[members], within(members))
        return pa.table({"grp": group, "part": part, "id": ids, "root": root})

    # the placed rows come from well compressed files, so Spark takes them for small enough to broadcast long after they aren't
    rows = placed.hint("merge").join(payload, "id").withColumn("task", F.expr(f"pmod(xxhash64(grp, part), {tasks})"))
    return rows.groupBy("task").applyInArrow(run, "grp bigint, part bigint, id bigint, root bigint")


def _shingle_rows(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for found in words(batch.column(1)):
                sets = list(_shingle_sets(found, size))
                n = np.array([len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[found.first_row:found.first_row + len(found)], n)), pa.array(np.repeat(n, n)),
                     pa.array(np.concatenate(sets).view(np.int64))], ["id", "n_shingles", "grp"])

    return run


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    return docs.mapInArrow(_shingle_rows(size), "id bigint, n_shingles bigint, grp bigint")


def mostly_shared(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """``docs (id, text)`` without those that hold too many shingles of their own to be similar to any other.

    This needs only a count of each document's own shingles, so what pages of one template share isn't joined to every page.
    An id with several texts stays.
    """
    own = (_shingles(docs, size).groupBy("grp").agg(F.min("id").alias("id"), F.max("id").alias("high"), F.min("n_shingles").alias("n_shingles"))
           .where("id = high").groupBy("id").agg(F.count("*").alias("own"), F.min("n_shingles").alias("n_shingles")))
    texts = docs.groupBy("id").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    unlike = own.where(f"100 * (n_shingles - own) < {percent} * n_shingles").join(texts.where("low = high"), "id", "left_semi")
    return docs.join(saved(unlike.select("id"), "unlike"), "id", "left_anti")


def rarest_shingles(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """``(grp, id)``: the rarest shingles of each of ``docs (id, text)``; any two similar documents share one of them.

    Sets that overlap by ``percent`` of their union have at least that part of either set in common.  So if all sets are
    ordered alike, the common part can't lie wholly among the most frequent shingles of a set, one fewer than that part.
    Shingles of a single document join nothing and are left out.
    """
    rows = _shingles(mostly_shared(docs, percent, size), size)
    holders = rows.groupBy("grp").agg(F.count("*").alias("holders")).where("holders > 1")
    place = F.dense_rank().over(W.partitionBy("id").orderBy(F.desc("holders"), F.desc("grp")))
    return rows.join(holders, "grp").withColumn("place", place).where(f"100 * place >= {percent} * n_shingles").select("grp", "id").distinct()


def _meetings(buckets: DataFrame, part_size: int) -> DataFrame:
    """Rows of ``buckets (grp, id, size)`` that aren't alone, with the group's smallest id as ``hub`` and the number of its ``parts``.

    One bucket stands for all with the same members.
    """
    groups = (buckets.groupBy("grp").agg(F.count("*").alias("n"), F.min("id").alias("hub"), F.max("id").alias("high"),
                                         F.expr("bit_xor(xxhash64(id))").alias("members"), F.sum("size").alias("total"))
              .where("n > 1").groupBy("n", "hub", "high", "members").agg(F.min("grp").alias("grp"), F.min("total").alias("total")))
    return buckets.join(groups.select("grp", "hub", F.expr(f"CAST(ceil(total / {part_size}) AS BIGINT)").alias("parts")), "grp")


def _links(buckets: DataFrame, payload: DataFrame, prepare: Callable, part_size: int, task_size: int,
           rarest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Edges ``(a, b)`` that connect the similar rows of each group of ``buckets (grp, id, size)``.

    Rows of large groups that aren't connected to the group's smallest meet the others by ``rarest``, or, without it, all of them.
    """
    members = saved(_meetings(buckets, part_size), "members")
    total, most = members.agg(F.sum("size"), F.max("parts")).first()
    if not total:
        return members.select(F.col("id").alias("a"), F.col("id").alias("b"))
    tasks = math.ceil(total / task_size)
    own_part = F.expr("pmod(xxhash64(id), parts)")
    placed = members.withColumn(
        "part", F.explode(F.when(F.col("id") == F.col("hub"), F.expr("sequence(0L, parts - 1)")).otherwise(F.array(own_part))))
    first = saved(_compare(placed.select("grp", "part", "id"), payload, prepare, tasks), "links")
    edges = first.select(F.col("id").alias("a"), F.col("root").alias("b"))
    if most == 1:
        return edges
    apart = saved(first.join(members.where("parts > 1"), ["grp", "id"]).where("root <> hub").select("grp", "id", "size", "parts"), "apart")
    if apart.isEmpty():
        return edges
    if rarest:
        sizes = members.join(apart.select("grp").distinct(), "grp", "left_semi").select("id", "size").distinct()
        rare = saved(rarest(sizes.select("id")).join(sizes, "id"), "rare")
        wanted = rare.join(apart.select("id").distinct(), "id", "left_semi").select("grp").distinct()
        again = rare.join(wanted, "grp", "left_semi").select("grp", "id", "size")
        return edges.unionByName(_links(again, payload, prepare, part_size, task_size))
    blocks = saved(apart.groupBy("grp", "parts").agg(F.expr(f"CAST(ceil(sum(size) / {part_size}) AS BIGINT)").alias("blocks")), "blocks")
    loads = blocks.agg(F.sum(F.col("blocks") * F.col("parts"))).first()[0]
    # every row apart meets every part: (block, part) pairs, numbered block * parts + part
    left = apart.join(blocks, ["grp", "parts"]).select(
        "grp", "id", F.expr("explode(transform(sequence(0L, parts - 1), p -> pmod(xxhash64(id, 1), blocks) * parts + p))").alias("part"))
    right = members.join(blocks, ["grp", "parts"]).select(
        "grp", "id", F.expr("explode(transform(sequence(0L, blocks - 1), b -> b * parts + pmod(xxhash64(id), parts)))").alias("part"))
    second = _compare(left.unionByName(right).distinct(), payload, prepare, math.ceil(2 * loads * part_size / task_size))
    return edges.unionByName(second.select(F.col("id").alias("a"), F.col("root").alias("b")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    percent: int = 75, shingle: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether the row has that id).  NULL or wordless texts have no shingles and stand
    alone.  A row with a NULL id can't be named by others: its component is NULL and it is kept.
    Repeated rows count as one document.  Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = saved(docs.mapInArrow(
        _sketch_batches(shingle), "id bigint, n_shingles bigint, key1 bigint, key2 bigint, bands array<bigint>, registers binary"),
        "sketches")
    usable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = saved(usable.groupBy("key1", "key2").agg(F.min("id").alias("first")), "classes")
    unique = saved(usable.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"]), "unique")

    def rarest(ids: DataFrame) -> DataFrame:
        return rarest_shingles(docs.join(ids, "id").select("id", "text"), percent, shingle)

    buckets = unique.select(F.explode("bands").alias("grp"), "id", F.lit(1).alias("size"))
    likely = _links(buckets, unique.select("id", "n_shingles", "registers"), _by_sketch(percent / 100), SKETCHES_PER_PART, SKETCHES_PER_TASK, rarest)
    clusters = connected_components(likely.where("a <> b"))
    clusters = saved(clusters.select(F.col("component").alias("grp"), F.col("node").alias("id"))
                     .join(unique.select("id", F.col("n_shingles").alias("size")), "id"), "clusters")
    links = _links(clusters, docs, _by_shingles(percent, shingle), SHINGLES_PER_PART, SHINGLES_PER_TASK, rarest)
    found = connected_components(links.where("a <> b"))

    first = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "key1", "key2", F.coalesce("component", "first").alias("component"))
    return (sketches.select("id", "n_shingles", "key1", "key2").join(first, ["key1", "key2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
