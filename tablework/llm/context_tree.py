"""Language-model scores: a weighted tree of byte contexts, beside a smoothed word model.

Context tree.  The next byte is coded bit by bit.  At each bit, each context (the last 0 to ``DEPTH`` bytes) has a
Krichevsky-Trofimov estimate from the bits seen after it.  How well that estimate would have coded them is its evidence, and a
context's weight is half its own evidence and half the product of the weights of its longer contexts.  A bit's chance is the
mixture of the estimates of all depths by these weights; a context that was never seen leaves its share to the one before it.

All contexts of the documents to learn from take part, so the model grows with the corpus.  Contexts are worked on in groups that share
their last ``SHARED`` bytes: once to sum up the evidence for the shorter contexts, of which there are few enough for the driver, and
once to code every byte sequence that occurs.  At most ``FREQUENT_GRAMS`` of these code lengths are sent to every task; the other
sequences of each document are joined to theirs.

Word model.  Word counts grow with the corpus.  At most ``FREQUENT_WORDS`` words are so frequent that they
are sent to every task; the other words of each document are joined to their counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import saved
from tablework.llm.text import slices, words

DEPTH, SHARED = 5, 3
FREQUENT_WORDS, FREQUENT_GRAMS = 1_000_000, 4_000_000
#: Keys that are added up at a time.
KEYS_PER_RANGE = 500_000
#: Bits of a byte sequence below the bytes that its group shares.
_BELOW = 8 * (DEPTH + 1 - SHARED)
#: Stands for the end of a text among word hashes, and before and after a text among bytes.
END_WORD, END_BYTE = 0, 0


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, and one end per text, with the ``DEPTH`` bytes before it, the nearest highest; bounds of the texts."""
    n = len(bounds) - 1
    ends = bounds[1:] + np.arange(1, n + 1)
    stream = np.full(len(data) + n, END_BYTE, np.uint8)
    inside = np.ones(len(stream), bool)
    inside[ends - 1] = False
    stream[inside] = data
    out, starts = stream.astype(np.uint64), np.concatenate([[0], ends[:-1]])
    for back in range(1, DEPTH + 1):
        before = np.full(len(stream), END_BYTE, np.uint8)
        before[back:] = stream[:-back]
        for j in range(back):  # a text doesn't see the one before it
            at = starts + j
            before[at[at < ends]] = END_BYTE
        out |= before.astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    return out, np.concatenate([[0], ends])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up the counts of equal keys; each part is sorted, so one range of keys after the other is held in memory."""
    if not parts:
        return
    longest = max((k for k, _ in parts), key=len)
    ranges = 1 + sum(len(k) for k, _ in parts) // KEYS_PER_RANGE
    edges = longest[len(longest) * np.arange(1, ranges) // ranges]
    cuts = [np.concatenate([[0], np.searchsorted(k, edges), [len(k)]]) for k, _ in parts]
    for i in range(ranges):
        keys, which = np.unique(np.concatenate([k[c[i]:c[i + 1]] for (k, _), c in zip(parts, cuts)]), return_inverse=True)
        yield keys, np.bincount(which, np.concatenate([n[c[i]:c[i + 1]] for (_, n), c in zip(parts, cuts)]), len(keys))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte sequences (kind 0) and of word hashes (kind 1), per batch."""
    for batch in batches:
        grams, tokens = [], [(np.array([END_WORD], np.uint64), np.array([batch.num_rows]))]
        for _, data, bounds in slices(batch.column(0)):
            grams.append(np.unique(_grams(data, bounds)[0], return_counts=True))
        for found in words(batch.column(0)):
            tokens.append(np.unique(found.hashes(), return_counts=True))
        for kind, parts in ((0, grams), (1, tokens)):
            for keys, counts in _merged(parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                    ["kind", "key", "n"])


_SMALL = 1 << 16
_LOG_RISING = np.concatenate([[0], np.cumsum(np.log(np.arange(_SMALL) + 0.5))])
_LOG_FACTORIAL = np.concatenate([[0], np.cumsum(np.log(np.arange(1, _SMALL + 1)))])


def _log_ratio(n: np.ndarray, small: np.ndarray, start: float) -> np.ndarray:
    """log(gamma(n + start) / gamma(start)) for whole numbers, from a table or by Stirling's series."""
    out = small[np.minimum(n, _SMALL).astype(np.int64)]
    large = n > _SMALL
    if large.any():
        x = n[large] + start
        out[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - math.lgamma(start)
    return out


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimate gives to so many zeros and ones."""
    return _log_ratio(zeros, _LOG_RISING, 0.5) + _log_ratio(ones, _LOG_RISING, 0.5) - _log_ratio(zeros + ones, _LOG_FACTORIAL, 1.0)


def _weight(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, longer) - math.log(2)


@dataclass
class Chances:
    """The chance of a one as far as contexts up to some depth decide it.

    ``mixed`` is what their estimates contribute, ``left`` the share that longer contexts have, and ``last`` the chance if
    there are none.
    """

    mixed: np.ndarray
    left: np.ndarray
    last: np.ndarray

    def at(self, rows: np.ndarray) -> Chances:
        return Chances(self.mixed[rows], self.left[rows], self.last[rows])

    def deeper(self, zeros: np.ndarray, ones: np.ndarray, stop: np.ndarray | float) -> Chances:
        """With the estimates of the next longer contexts, which take the share ``stop`` of what is left."""
        seen, own = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
        last = np.where(seen, self.mixed + self.left * own, self.last)
        return Chances(np.where(seen, self.mixed + self.left * stop * own, last), np.where(seen, self.left * (1 - stop), 0), last)


class ShortContexts:
    """The chances that contexts shorter than ``SHARED`` bytes give, for each bit of the next byte.

    Bits are numbered by a leading one and the bits before them; a key is the context followed by that number.  ``longer`` sums
    the log weights of the next longer contexts.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray):
        levels = []
        for _ in range(SHARED):
            own = _evidence(zeros, ones)
            weight = _weight(own, longer)
            parents, above = np.unique((keys >> 16 << 8) | (keys & 255), return_inverse=True)
            levels.append((keys, zeros, ones, np.exp(own - math.log(2) - weight), above))
            keys, (zeros, ones, longer) = parents, (np.bincount(above, x, len(parents)) for x in (zeros, ones, weight))
        found = Chances(*(np.full(256, x) for x in (0.0, 1.0, 0.5)))
        self.levels = []
        for i, (keys, zeros, ones, stop, above) in enumerate(reversed(levels)):
            found = (found.at(keys) if i == 0 else found.at(above)).deeper(zeros, ones, stop)
            self.levels.append((keys, found))

    def chances(self, keys: np.ndarray) -> Chances:
        """For contexts of ``SHARED - 1`` bytes; one that was never seen has the chance of a shorter one."""
        out = Chances(*(np.full(len(keys), x) for x in (0.5, 0.0, 0.5)))
        for depth, (known, found) in enumerate(self.levels):
            own = (keys >> 8 * (SHARED - depth) << 8) | (keys & 255)
            at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
            hit = known[at] == own if len(known) else np.zeros(len(own), bool)
            new = found.at(at[hit])
            out.mixed[~hit], out.left[~hit] = out.last[~hit], 0
            out.mixed[hit], out.left[hit], out.last[hit] = new.mixed, new.left, new.last
        return out


class LongContexts:
    """Contexts of ``SHARED`` to ``DEPTH`` bytes: all sequences of some groups, in order, with their counts (0: only to be coded)."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        self.rows, self.counts, self.above = [keys], [n.astype(np.float64)], []
        for _ in range(DEPTH - SHARED):
            shorter, above = np.unique((self.rows[0] >> 16 << 8) | (self.rows[0] & 255), return_inverse=True)
            self.counts.insert(0, np.bincount(above, self.counts[0], len(shorter)))
            self.rows.insert(0, shorter)
            self.above.insert(0, above)

    def _bit(self, level: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By depth, for one bit of the next byte: the place of each row among the contexts with their bits so far, their first rows, zeros and ones."""
        out = []
        for rows, n in zip(self.rows, self.counts):
            so_far = rows >> (8 - level)
            opens = np.concatenate([[True], so_far[1:] != so_far[:-1]])
            first = np.flatnonzero(opens)
            ones = np.add.reduceat(n * ((rows >> (7 - level)) & 1), first)
            out.append((np.cumsum(opens) - 1, first, np.add.reduceat(n, first) - ones, ones))
        return out

    def _weights(self, bits: list) -> tuple[np.ndarray, list[np.ndarray | float]]:
        """Log weights of the shortest contexts, and the share by depth that a context's own estimate has."""
        stops: list[np.ndarray | float] = [1.0]
        weight = _evidence(*bits[-1][2:])
        for d in range(len(bits) - 2, -1, -1):
            parent = bits[d][0][self.above[d][bits[d + 1][1]]]
            own = _evidence(*bits[d][2:])
            weight = _weight(own, np.bincount(parent, weight, len(own)))
            stops.insert(0, np.exp(own - math.log(2) - weight))
        return weight, stops

    def _short_keys(self, rows: np.ndarray, level: int) -> np.ndarray:
        return (rows >> 16 << 8) | (1 << level) | ((rows & 255) >> (8 - level))

    def sums(self) -> tuple[np.ndarray, ...]:
        """What these contexts add to the shorter ones: keys, zeros, ones and log weights."""
        parts = []
        for level in range(8):
            bits = self._bit(level)
            parts.append((self._short_keys(self.rows[0][bits[0][1]], level), *bits[0][2:], self._weights(bits)[0]))
        keys, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return keys, *(np.bincount(which, np.concatenate([p[i] for p in parts]), len(keys)) for i in (1, 2, 3))

    def code_lengths(self, short: ShortContexts) -> np.ndarray:
        """Bits that the last byte of each sequence takes after the others."""
        total = np.zeros(len(self.rows[-1]))
        for level in range(8):
            bits = self._bit(level)
            stops = self._weights(bits)[1]
            chances = short.chances(self._short_keys(self.rows[0][bits[0][1]], level))
            for d, (_, first, zeros, ones) in enumerate(bits):
                if d:
                    chances = chances.at(bits[d - 1][0][self.above[d - 1][first]])
                chances = chances.deeper(zeros, ones, stops[d])
            one = chances.last[bits[-1][0]]
            total -= np.log2(np.where((self.rows[-1] >> (7 - level)) & 1, one, 1 - one))
        return total


def _by_group(work: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]) -> Callable:
    """Call ``work`` with the keys, counts and uses of whole groups; rows come in order of their keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:  # the last group may go on in the next batch
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            group = held[0] >> _BELOW
            cut = np.searchsorted(group, group[-1]) if len(group) else 0
            if cut:
                yield work(*(h[:cut] for h in held))
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield work(*held)

    return run


def _summed(keys: np.ndarray, n: np.ndarray, used: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in LongContexts(keys, n).sums()], ["key", "zeros", "ones", "longer"])


def code_lengths(grams: DataFrame) -> DataFrame:
    """``key``, ``used`` and ``bits`` of each byte sequence in ``grams (key, n, used)``, which learns from the counts ``n``."""
    context = grams.sparkSession.sparkContext
    groups = grams.repartition(F.shiftright("key", _BELOW)).sortWithinPartitions("key")
    sums = groups.mapInArrow(_by_group(_summed), "key bigint, zeros double, ones double, longer double").where("zeros + ones > 0")
    # at most 255 rows for each pair of bytes
    short = sums.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow().sort_by("key")
    sent = context.broadcast(ShortContexts(*(short[c].to_numpy() for c in ("key", "zeros", "ones", "longer"))))

    def coded(keys: np.ndarray, n: np.ndarray, used: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(used), pa.array(LongContexts(keys, n).code_lengths(sent.value).astype(np.float32))], ["key", "used", "bits"])

    return groups.mapInArrow(_by_group(coded), "key bigint, used bigint, bits float")


class KeyedValues:
    """Values by 64-bit key, each kept where a hash of its key points or in the next free slot.

    A key is found in one or two steps, while halving a sorted array of some millions takes more than twenty.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.free = np.uint64(0)  # marks free slots, so it can't be one of the keys
        while (keys == self.free).any():
            self.free += np.uint64(1)
        self.keys = np.full(1 << self.bits, self.free)
        self.values = np.zeros(1 << self.bits, values.dtype)
        left, at = np.arange(len(keys)), self._slots(keys)
        while len(left):
            open_ = self.keys[at] == self.free
            self.keys[at[open_]] = keys[left[open_]]
            placed = self.keys[at] == keys[left]
            self.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], self._next(at[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 if it has none, and whether it has one."""
        at = self._slots(keys)
        there = self.keys[at]
        on = np.flatnonzero((there != keys) & (there != self.free))
        while len(on):
            at[on] = self._next(at[on])
            there = self.keys[at[on]]
            on = on[(there != keys[on]) & (there != self.free)]
        return self.values[at], (self.keys[at] == keys) & (keys != self.free)


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, counts = model.value
        for batch in batches:
            bits, tokens, known, base, rare, rare_grams = [], [], [], [], [], []
            for _, data, bounds in slices(batch.column(1)):
                grams, cuts = _grams(data, bounds)
                lengths, frequent = sequences.find(grams)
                bits.append(np.add.reduceat(lengths, cuts[:-1], dtype=np.float64))
                cuts = np.concatenate([[0], np.cumsum(~frequent)])[cuts]
                rare_grams.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(grams[~frequent].view(np.int64))))
            for found in words(batch.column(1)):
                h = found.hashes()
                logs, frequent = counts.find(h)
                sums = np.concatenate([[0], np.cumsum(logs)])
                hits = np.concatenate([[0], np.cumsum(frequent)])
                tokens.append(np.diff(found.bounds) + 1)
                known.append(np.diff(hits[found.bounds]))
                base.append(np.diff(sums[found.bounds]))
                cuts = found.bounds - hits[found.bounds]
                rare.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(h[~frequent].view(np.int64))))
            columns = [np.concatenate(c) if c else np.empty(0) for c in (tokens, known, base, bits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))),
                 *(pa.concat_arrays(r) if r else pa.array([], pa.list_(pa.int64())) for r in (rare, rare_grams))],
                ["row", "n_tokens", "n_known", "logs", "bits", "rare", "rare_grams"])

    return run


def language_scores(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by models of the documents where ``learn_from`` holds.

    Returns one row per document: ``id``, ``learned`` (whether the models saw it), ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (log10 probability under word counts
    plus one) and ``score`` (log10 probability of its bytes and end after their contexts).  NULL texts are empty:
    one token, the end.  With nothing to learn from, all bytes have the same chance.  Repeated rows count as
    often as they occur.  Other columns are ignored.
    """
    learned = F.coalesce(learn_from, F.lit(False))
    def counted(some: DataFrame) -> DataFrame:
        return some.select(F.col(text_column)).mapInArrow(_count_batches, "kind tinyint, key bigint, used bigint")

    # byte sequences of the other documents need estimates too
    counts = counted(docs.where(learned)).withColumn("n", F.col("used")).unionByName(
        counted(docs.where(~learned)).where("kind = 0").withColumn("n", F.lit(0).cast("long")))
    counts = saved(counts.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("used").alias("used")), "counts")
    tokens = counts.where("kind = 1").select("key", "n")
    n, distinct = tokens.agg(F.sum("n"), F.count("*")).first()
    n = n or 0
    frequent = tokens.where(F.col("n") * FREQUENT_WORDS >= n).toArrow()  # at most FREQUENT_WORDS rows
    end = docs.where(learned).count()

    context = docs.sparkSession.sparkContext
    grams = counts.where("kind = 0").select("key", "n", "used")
    estimates = saved(code_lengths(grams), "estimates")
    used = estimates.agg(F.sum("used")).first()[0] or 0
    often = F.col("used") * FREQUENT_GRAMS >= used
    sequences = estimates.where(often).toArrow()  # at most FREQUENT_GRAMS rows
    sent = context.broadcast((KeyedValues(sequences["key"].to_numpy().view(np.uint64), sequences["bits"].to_numpy()),
                              KeyedValues(frequent["key"].to_numpy().view(np.uint64), np.log10(frequent["n"].to_numpy() + 1.0))))

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    rows = docs.select(F.struct(F.col(id_column).alias("id"), learned.alias("learned")).alias("row"), F.col(text_column).alias("text"))
    scored = saved(rows.mapInArrow(_score(sent), f"row struct<id: {kind}, learned: boolean>, n_tokens bigint, n_known bigint, logs double, "
                                                 "bits double, rare array<bigint>, rare_grams array<bigint>").withColumn("nth", F.monotonically_increasing_id()), "scored")
    others = (scored.select("nth", F.explode("rare").alias("key")).join(tokens.where(F.col("n") * FREQUENT_WORDS < n), "key")
              .groupBy("nth").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    other_bits = (scored.select("nth", F.explode("rare_grams").alias("key")).join(estimates.where(~often).select("key", F.col("bits").alias("b")), "key")
                  .groupBy("nth").agg(F.sum("b").alias("more_bits")))
    zero = F.lit(0)
    return scored.drop("rare", "rare_grams").join(others, "nth", "left").join(other_bits, "nth", "left").select(
        "row.id", "row.learned", "n_tokens", (F.col("n_known") + F.coalesce("more", zero) + int(end > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) + math.log10(end + 1) - F.col("n_tokens") * math.log10(n + distinct + 1)).alias("base_score"),
        ((F.col("bits") + F.coalesce("more_bits", zero)) * -math.log10(2)).alias("score"))
