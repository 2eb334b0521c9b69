"""Jobs that apply the operators to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.context_tree import language_scores
from tablework.llm.decontamination import benchmark_overlap
from tablework.llm.fill_in_middle import fill_in_middle, original_text
from tablework.llm.grades import fit_grades, graded
from tablework.llm.licenses import license_scan
from tablework.llm.line_rules import quality_rules
from tablework.llm.mixing import mixing_plan
from tablework.llm.near_duplicates import near_duplicates
from tablework.llm.repeated_passages import without_repeated_passages
from tablework.llm.secrets import secret_spans
from tablework.llm.vector_codes import label_errors, vector_codes


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    out = quality_rules(_table(spark, tables_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices found in every document."""
    return license_scan(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes, at weights 3, 1, 2 in turn."""
    return mixing_plan(_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, with a digest of the items found."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; about one in seven is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    out = language_scores(_table(spark, tables_dir, "documents"), ~held_out)
    return out.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document: 0 toxic, 1 poor, 2 good, learned from the rated ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    ratings = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
    return graded(docs, fit_grades(docs, ratings)).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and the places of all spans."""
    base = ("assign", "access", "hex")
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        places("spans").alias("spans"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle training, with digests of the output and of the text read back from it."""
    out = fill_in_middle(_table(spark, tables_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every usable embedding, and how far it is from the vector."""
    codes, books = vector_codes(_table(spark, tables_dir, "embeddings"), label_column="label")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return label_errors(codes).select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages that occur elsewhere too, with a digest of its other words."""
    out = without_repeated_passages(_table(spark, tables_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
