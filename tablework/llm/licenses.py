"""Licence notices in text, found by diagonal voting.

Every pair of consecutive words of a document is hashed and joined to the places of the same pair in
the templates.  A pair at word p of the document and word q of a template votes for the diagonal p - q.
Votes are summed per diagonal; incomplete diagonals next to each other (a word was added or left out)
are merged, and a span counts if enough of its template's pairs were found.

Built from SQL functions; the joined table holds the fixed templates below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names that count wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of licence notices, found even if a few words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution license": "cc",
}
#: Share of a notice's word pairs that a span must have.
NOTICE_SHARE = 0.8
#: Diagonals this close are merged.
DRIFT = 3


def licence_words(text: Column) -> Column:
    """Lower-case words of digits, letters and characters outside ASCII; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _pair_hashes(words: Column) -> Column:
    """Hashes of all pairs of consecutive words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def template_places(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: ``pair``, ``template``, ``label``, ``q``, ``pairs`` and ``needed``."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(float(share)).alias("share"))
            for i, (text, label, share) in enumerate([(t, n, 1.0) for t, n in phrases.items()] + [(t, n, NOTICE_SHARE) for t, n in notices.items()])]
    templates = spark.range(1).select(F.inline(F.array(*rows))).withColumn("pair_list", _pair_hashes(F.split("text", " ")))
    return templates.select("template", "label", F.size("pair_list").alias("pairs"), F.ceil(F.size("pair_list") * F.col("share")).alias("needed"),
                            (F.col("share") == 1).alias("base"), F.posexplode("pair_list").alias("q", "pair"))


def licence_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Spans in ``docs (id, print, words)``: ``first`` and ``last`` word, ``label``, ``base`` and ``found`` (share of pairs)."""
    grams = docs.select("id", "print", F.posexplode(_pair_hashes(F.col("words"))).alias("p", "pair"))
    votes = grams.join(F.broadcast(template_places(docs.sparkSession, phrases, notices)), "pair")
    # repeated rows of one document vote once
    votes = votes.dropDuplicates(["id", "print", "template", "p", "q"]).withColumn("diagonal", F.col("p") - F.col("q"))
    template = ["id", "print", "template", "label", "base", "pairs", "needed"]
    diagonals = votes.groupBy(*template, "diagonal").agg(
        F.count("*").alias("n"), F.min("p").alias("first"), (F.max("p") + 1).alias("last"), F.min("q").alias("q_first"), F.max("q").alias("q_last"))
    whole = diagonals.where("n = pairs")
    # the rest of a notice continues on a later diagonal, further on in the template
    by_place = W.partitionBy(*template).orderBy("first", "diagonal")
    new = F.coalesce((F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) > DRIFT)
                     | (F.col("q_first") <= F.lag("q_last").over(by_place)), F.lit(True))
    merged = (diagonals.where("n < pairs AND NOT base").withColumn("run", F.sum(new.cast("int")).over(by_place))
              .groupBy(*template, "run").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    columns = [*template, "n", "first", "last"]
    return whole.select(columns).unionByName(merged.select(columns)).where("n >= needed").select(
        "id", "print", "label", "base", "first", "last", F.least(F.lit(1.0), F.col("n") / F.col("pairs")).alias("found"))


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **templates) -> DataFrame:
    """Licence phrases and notices of each document.

    Returns one row per document: ``id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of these), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined; the latter with the notices' labels) and ``score`` (share found of the best span, else 0).  NULL and
    empty texts have no words; repeated rows count once and are returned as often.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("print"), licence_words(F.col(text_column)).alias("words"))
    base = F.col("base")
    found = licence_spans(rows, **templates).groupBy("id", "print").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"), F.max(F.when(base, F.col("first"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"), F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("found").alias("score"))
    sizes = rows.select("id", "print", F.size("words").cast("long").alias("n_words"))
    joined = sizes.alias("d").join(found.alias("f"), F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.print") == F.col("f.print")), "left")

    def text(labels: str) -> Column:
        return F.coalesce(F.array_join(labels, ","), F.lit(""))

    return joined.select("d.id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"),
                         F.col("last_word").cast("long").alias("last_word"), text("base_labels").alias("base_labels"), text("labels").alias("labels"),
                         F.coalesce("score", F.lit(0.0)).alias("score"))
