"""Mixing sources to target weights by repeating and sampling whole documents.

Words are summed per source, targets follow from the sources' weights, and each source's rate is its
target over its size.  A document is emitted floor(rate) times, plus once more with a probability equal
to the fraction, decided by a hash of the document, so reruns agree and no state is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablework.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between blanks and line breaks; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the values of ``cycle``, dealt in turn to the sources in order, NULL last.

    Ranks come from a distributed sort and the row counts of its partitions.
    """
    row = F.monotonically_increasing_id()
    order = saved(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("row", row), "ordered_sources")
    order = order.withColumn("part", F.shiftright("row", 33)).withColumn("row", F.col("row").bitwiseAND((1 << 33) - 1))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = order.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    values = F.array(*(F.lit(float(w)) for w in cycle))
    return order.join(parts, "part").select(
        *sources.columns, F.get(values, ((F.col("row") + F.col("offset")) % len(cycle)).cast("int")).alias("weight"))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` and ``rate`` to ``sources (source, source_size, weight)``.

    Targets share ``share`` times all words by weight.  None is above ``most`` times its source's size;
    the excess goes to the others by weight until that holds for all.  Sources without words get 0.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, F.col("source_size") * most
    while True:
        full = capped <= F.col("weight") * level
        fixed, weight = sources.agg(F.sum(F.when(full, capped)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (share * total - (fixed or 0)) / weight <= level:
            break
        level = (share * total - (fixed or 0)) / weight
    target = F.least(capped, F.col("weight") * level)
    return sources.withColumn("target", target).withColumn(
        "rate", F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0))


def copies(rate: Column, *identity: Column, seed: int = 17) -> Column:
    """How often to emit the document with this identity: floor(rate), and one more by chance."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _sizes_and_rates(docs: DataFrame, id_column: str, text_column: str, source_column: str,
                     cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    sized = saved(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              word_count(F.col(text_column)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = saved(source_targets(cycled_weights(sources, cycle), share, most), "targets")
    return sized, rates.withColumnRenamed("source", "_mix_source").withColumnRenamed("rate", "_mix_rate")


def mixing_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                **options) -> DataFrame:
    """How often each document enters the mix.

    ``options`` are ``cycle`` (weights dealt to the sources in order), ``share`` (size of the mix over
    all words) and ``most`` (highest rate).  Returns one row per document: ``id``, ``source``, ``size`` in
    words, ``source_size``, ``target`` and ``copies``.  NULL texts have no words; NULL is a source of its
    own, the last; rows that repeat an id are drawn alike.  Other columns are ignored, whatever their names.
    """
    sized, rates = _sizes_and_rates(docs, id_column, text_column, source_column, **options)
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
            .select("id", "source", "size", "source_size", "target", copies(F.col("_mix_rate"), F.col("id")).alias("copies")))


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixing_plan`` says, with all their columns."""
    _, rates = _sizes_and_rates(docs, id_column, text_column, source_column, **options)
    times = copies(F.col("_mix_rate"), docs[id_column])
    rows = docs.join(rates.select("_mix_source", "_mix_rate"), docs[source_column].eqNullSafe(F.col("_mix_source"))).where(times > 0)
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("_mix_copy")).drop("_mix_copy")
