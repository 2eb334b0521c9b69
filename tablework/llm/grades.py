"""Graded text quality by ordinal regression.

Ratings are ordered grades.  One weight per hashed text feature gives a document's level, and ordered
thresholds turn it into the chance of more than each grade: P(grade > k) = 1 / (1 + exp(threshold_k - level)).
Both are fitted together, to make the grades that were given as likely as possible: P(grade > k - 1) - P(grade > k).
The features are the distinct words of the whole text and the three bytes after each, which carry
markup and junk that no word list has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.text import ALPHANUMERIC, Words, mix, words

FEATURES = 1 << 18
#: Rated documents to fit on, at most, and how many features each of them may have.
FIT_DOCUMENTS, FIT_FEATURES = 20_000, 4_096
#: Least distance of two thresholds.
GAP = 0.05


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of consecutive texts, distinct within each, and the bounds of the texts."""
    h, text = found.hashes(), np.repeat(np.arange(len(found), dtype=np.uint64), np.diff(found.bounds))
    tail = np.zeros(len(h), np.uint64)
    data = np.concatenate([found.data, np.zeros(2, np.uint8)])
    for ahead in range(3 if len(h) else 0):
        tail = (tail << np.uint64(8)) | data[np.minimum(found.ends + ahead, len(data) - 1)]
    number = np.concatenate([h, mix(tail + np.uint64(1))]) % np.uint64(FEATURES)
    keys = np.unique((np.concatenate([text, text]) << np.uint64(32)) | number)
    return (keys & np.uint64(2**32 - 1)).astype(np.int64), np.searchsorted(keys, np.arange(len(found) + 1, dtype=np.uint64) << np.uint64(32))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def levels(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.weights[features])])
        return np.diff(sums[bounds])

    def chances(self, levels: np.ndarray) -> np.ndarray:
        """P(grade > k) for each document and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - levels[:, None], -50, 50)))


def _ordered(thresholds: np.ndarray) -> np.ndarray:
    steps = GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - steps) + steps


def slopes(chances: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood of given grades changes with each document's level, and with the thresholds.

    A grade lies between two chances, a = P(grade > k - 1) and b = P(grade > k), and has the likelihood a - b.
    """
    n, top = chances.shape
    ends = np.column_stack([np.ones(n), chances, np.zeros(n)])
    rows = np.arange(n)
    a, b = ends[rows, grades], ends[rows, grades + 1]
    likelihood = np.maximum(a - b, 1e-9)
    return 1 - a - b, (np.bincount(grades + 1, b * (1 - b) / likelihood, top + 2) - np.bincount(grades, a * (1 - a) / likelihood, top + 2))[1:-1]


def fit(features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, *, rounds: int = 60, shrink: float = 0.01, rate: float = 0.05) -> GradeModel:
    """Fit weights and thresholds to the likelihood of the grades (0 and up), by gradient steps in random batches.

    A weight's rate follows from how surely its feature tells grades apart: the distance of its documents' mean
    grade from the mean of all, in standard errors.  Words that occur once or everywhere hardly move.
    """
    n, top = len(grades), int(grades.max(initial=1))
    share = np.array([np.clip((grades > k).mean() if n else 0.5, 0.01, 0.99) for k in range(top)])
    model = GradeModel(np.zeros(FEATURES), _ordered(np.log((1 - share) / share)))
    seen = np.bincount(features, minlength=FEATURES)
    lift = np.bincount(features, np.repeat(grades - grades.mean() if n else grades, np.diff(bounds)), FEATURES)
    surety = np.abs(lift) / np.sqrt(np.maximum(seen, 1)) / max(grades.std() if n else 1, 1e-9)
    rates = rate * np.clip((surety - 2) / 8, 0.02, 1) ** 2
    random = np.random.default_rng(5)
    for _ in range(rounds if n else 0):
        for batch in np.array_split(random.permutation(n), max(1, n // 32)):
            size = np.diff(bounds)[batch]
            cuts = np.concatenate([[0], np.cumsum(size)])
            own = features[np.arange(cuts[-1]) + np.repeat(bounds[:-1][batch] - cuts[:-1], size)]
            by_level, by_threshold = slopes(model.chances(model.levels(own, cuts)), grades[batch])
            used, which = np.unique(own, return_inverse=True)
            model.weights *= 1 - rate * shrink
            model.weights[used] += rates[used] * np.bincount(which, np.repeat(by_level, size), len(used))
            model.thresholds = _ordered(model.thresholds + rate * by_threshold)
    return model


def fit_grades(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
               grade_column: str = "grade", most: int = FIT_DOCUMENTS, most_features: int = FIT_FEATURES) -> GradeModel:
    """Fit on the rated documents, or on ``most`` of them, picked by a hash of their ids, if there are more.

    Texts with over ``most_features`` features are graded but not fitted on, so what the driver holds is bounded.
    """
    rated = ratings.select(F.col(id_column).alias("_id"), F.col(grade_column).cast("int").alias("grade")).dropna().dropDuplicates(["_id"])
    chosen = rated.orderBy(F.xxhash64("_id"), "_id").limit(most)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "_id").select("grade", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1), ALPHANUMERIC):
                numbers, bounds = _features(found)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(numbers.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(found.first_row, len(found)), lists], ["grade", "features"])

    table = rows.mapInArrow(run, "grade int, features array<int>").where(F.size("features") <= most_features).toArrow()
    lists = table["features"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.empty(0, np.int64)
    return fit(lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), table["grade"].to_numpy())


def _grade(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1), ALPHANUMERIC):
                chances = model.value.chances(model.value.levels(*_features(found)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(found.first_row, len(found)), pa.array(chances.sum(1)), pa.array(chances[:, -1])],
                    ["id", "expected_grade", "top_chance"])

    return run


def graded(docs: DataFrame, model: GradeModel, id_column: str = "doc_id", text_column: str = "text", *, least: float = 0.5) -> DataFrame:
    """Grade every document by its whole text.

    Returns one row per document: ``id``, ``expected_grade``, ``top_chance`` (chance of the best grade) and ``kept``
    (whether that is ``least`` or more).  NULL and empty texts have no features and get the average level.
    Repeated rows get equal grades.  Other columns are ignored.
    """
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_grade(sent), f"id {kind}, expected_grade double, top_chance double").withColumn("kept", F.col("top_chance") >= least)
