"""Quality rules: word and repetition counts per document, and lines that many documents share.

Lines are normalised and hashed, and each host's distinct documents are counted per line.  A line of
more documents than the limit is boilerplate.  It is removed from all of them, and documents that
consist mostly of such lines are rejected; so are the members of a group of edited copies with more
members than the limit, as nothing tells them from pages of one template.

Everything is built from SQL functions.  Counts are partial aggregates, so a line or host holding a
third of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import saved

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8  # a power of two


def word_array(text: Column) -> Column:
    """Words between blanks and line breaks; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def normalised(line: Column) -> Column:
    """A line without case, digits or differences in spacing."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur twice or more in their text."""
    # hashes of 1, 2, 4 and 8 consecutive words, each from two of the size before
    df = df.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    step = 1
    while step < REPEAT_WINDOW:
        df = df.withColumn("windows", F.zip_with("windows", F.slice("windows", step + 1, F.size("words")), lambda a, b: F.xxhash64(a, b)))
        step *= 2
    whole = F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))
    df = df.withColumn("windows", F.slice("windows", 1, whole))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("by_hash", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    at = F.filter(F.transform("by_hash", lambda x, k: F.when(
        (x["h"] == F.get("by_hash", k - 1)["h"]) | (x["h"] == F.get("by_hash", k + 1)["h"]), x["i"])), lambda i: i.isNotNull())
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(F.sort_array(at), start, lambda seen, i: F.struct(
        (i + REPEAT_WINDOW).alias("upto"),
        (seen["n"] + REPEAT_WINDOW - F.greatest(F.lit(0), seen["upto"] - i)).alias("n")), lambda seen: seen["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("by_hash")


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts for each row of ``docs (id, print, text)`` and whether they fail the base rules."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    df = docs.select("id", "print", word_array(F.col("text")).alias("words"), lines.alias("lines"),
                     F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    df = df.select("id", "print", "words", "n_symbols", F.size("words").cast("long").alias("n_words"),
                   F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    df = _with_repeated_words(df).drop("words")
    return df.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))


def shared_lines(docs: DataFrame, *, share: float = 0.002, least: int = 5, most: int = 100) -> DataFrame:
    """Boilerplate of each document in ``docs (id, print, host, text)`` that has any.

    Returns ``id``, ``print``, ``removed`` (for each line whether it is boilerplate), ``removed_words`` and ``line_words``
    (of all lines).  A line's limit is ``share`` of its host's distinct documents, but at least ``least`` and at most
    ``most`` documents, so that large hosts keep no lines that thousands share.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: normalised(x))
    lines = F.transform(lines, lambda x: F.struct(F.when(x != "", F.xxhash64(x)).alias("line"), F.when(x != "", F.size(F.split(x, " "))).otherwise(0).alias("words")))
    rows = saved(docs.select("id", "print", "host", F.posexplode(lines).alias("at", "x")).select("id", "print", "host", "at", "x.*").distinct(), "lines")
    hosts = docs.groupBy("host").agg(F.count_distinct("print").alias("docs")).select(F.col("host").alias("h"), "docs")
    counts = rows.where("line IS NOT NULL").groupBy("host", "line").agg(F.count_distinct("print").alias("n")).where(F.col("n") > least)
    boilerplate = counts.join(hosts, F.col("host").eqNullSafe(F.col("h"))).where(F.col("n") > F.least(share * F.col("docs"), F.lit(most))).select("h", F.col("line").alias("l"))
    often = F.col("l").isNotNull()
    marked = rows.join(boilerplate, (F.col("line") == F.col("l")) & F.col("host").eqNullSafe(F.col("h")), "left")
    return marked.groupBy("id", "print").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", often.alias("removed")))), lambda x: x["removed"]).alias("removed"),
        F.sum(F.when(often, F.col("words")).otherwise(0)).alias("removed_words"), F.sum("words").alias("line_words")).where("removed_words > 0")


def _inputs(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    text = F.col(text_column)
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("print"), F.col(host_column).alias("host"), text.alias("text"))


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.print") == F.col(f"{b}.print"))


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", *,
                  depleted: float = 0.7, **limits) -> DataFrame:
    """Counts and verdict for each document.

    Returns one row per document: ``id``, the counts of ``text_counts``, ``base_failed``, ``removed_words`` (words
    of its boilerplate lines) and ``kept``, which is false where the base rules fail or more than ``depleted`` of
    the document's lines, by words, is boilerplate.  NULL and empty texts have no words, so they fail.  Rows
    with a NULL host are a host of their own; exact copies count as one document.  Other columns are ignored.
    """
    rows = _inputs(docs, id_column, text_column, host_column)
    shared = shared_lines(rows, **limits).drop("removed")
    # repeated rows (same id and text) meet one row of shared
    joined = text_counts(rows).alias("d").join(shared.alias("s"), _same_document("d", "s"), "left")
    emptied = F.coalesce(F.col("removed_words") > depleted * F.col("line_words"), F.lit(False))
    return joined.select("d.*", F.coalesce("removed_words", F.lit(0)).cast("long").alias("removed_words"),
                         (~F.col("base_failed") & ~emptied).alias("kept")).drop("print")


def clean_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", *,
                    depleted: float = 0.7, **limits) -> DataFrame:
    """The documents that pass the rules, with all their columns and without boilerplate lines."""
    rows = docs.select("*", F.xxhash64(F.col(text_column)).alias("_print"))
    inputs = _inputs(docs, id_column, text_column, host_column)
    shared = shared_lines(inputs, **limits).select(F.col("id").alias("_id"), F.col("print").alias("_of"), "removed", "removed_words", "line_words")
    shared = shared.select("_id", "_of", F.struct("removed", (F.col("removed_words") > depleted * F.col("line_words")).alias("emptied")).alias("_found"))
    # saved first: a filter on the counts would be pushed below them and repeat their work for every word
    counts = saved(text_counts(inputs).select("id", "print", "base_failed"), "counts")
    failed = counts.where("base_failed").select(F.col("id").alias("_id"), F.col("print").alias("_of"), F.lit(True).alias("_failed")).distinct()
    verdicts = saved(shared.join(failed, ["_id", "_of"], "full"), "verdicts")
    text = F.col(text_column)
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.get("_found.removed", i)), "\n")
    joined = rows.join(verdicts, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_print") == F.col("_of")), "left")
    joined = joined.where("_failed IS NULL AND NOT coalesce(_found.emptied, false)")
    return joined.withColumn(text_column, F.when(F.col("_found").isNotNull(), left).otherwise(text)).select(*docs.columns)
