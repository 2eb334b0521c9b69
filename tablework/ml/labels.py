"""Attaching machine labels to catalogued items."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

NO_LABELS = "No labels detected"


def attach_labels(items: DataFrame, annotations: DataFrame, key: str, label: str, confidence: str,
                  min_confidence: float = 0.9, placeholder: str = NO_LABELS) -> DataFrame:
    """Add ``labels``: the sorted distinct labels scoring above ``min_confidence``.

    Annotations are first reduced to distinct (item, label) pairs -- a partial
    aggregate, so repeated or heavy items shrink before the shuffle -- and
    restricted to listed items with a semi-join.  Items without a qualifying
    label get ``[placeholder]``.
    """
    strong = (
        annotations.where(F.col(confidence) > F.lit(min_confidence))
        .select(key, label)
        .distinct()
        .join(items.select(key), key, "left_semi")
    )
    per_item = strong.groupBy(key).agg(F.array_sort(F.collect_list(label)).alias("labels"))
    joined = items.join(per_item, key, "left")
    return joined.withColumn("labels", F.coalesce(F.col("labels"), F.array(F.lit(placeholder))))


def has_label_containing(text: str, labels: str = "labels") -> Column:
    return F.exists(F.col(labels), lambda x: x.contains(text))


LABEL_SCORES = "array<struct<label:string,score:double>>"


def label_with(df: DataFrame, column: str, labeller, min_score: float = 0.9,
               placeholder: str = NO_LABELS) -> DataFrame:
    """Run a caller's labelling function on ``column`` and keep the confident labels.

    ``labeller(value) -> iterable of (label, score)`` is plain Python; it runs in
    Arrow batches through a pandas UDF, once per row, on the executors.  The
    threshold, the placeholder and any later filtering are Spark expressions.
    Adds ``labels``: labels scoring above ``min_score`` in the order given, or
    ``[placeholder]`` when none does (also for a NULL value).
    """
    @pandas_udf(LABEL_SCORES)
    def scored(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: None if v is None else [{"label": str(lb), "score": float(sc)} for lb, sc in labeller(v)])

    kept = F.transform(F.filter(scored(F.col(column)), lambda x: x["score"] > F.lit(min_score)), lambda x: x["label"])
    return df.withColumn("labels", F.when(F.size(F.coalesce(kept, F.array())) > 0, kept)
                         .otherwise(F.array(F.lit(placeholder))))
