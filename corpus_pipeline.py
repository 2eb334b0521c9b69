"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns what it keeps with the columns of ``docs``; ``run`` writes
each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.decontamination import benchmark_overlap
from tablework.llm.line_rules import clean_documents
from tablework.llm.mixing import mixed
from tablework.llm.near_duplicates import near_duplicates
from tablework.llm.secrets import without_secrets
from tablework.llm.storage import saved


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` isn't an ``id`` of ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col("id").alias("_rejected"))
    return docs.join(ids, docs.doc_id == ids._rejected, "left_anti")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop boilerplate lines, and documents that are short, repetitive or mostly boilerplate."""
    return clean_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of those that repeat an id, or have none, and a text."""
    return _without(docs, near_duplicates(docs).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    return _without(docs, benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).where("contaminated"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets inside the texts."""
    return docs.withColumn("text", without_secrets(F.col("text")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources reach their target weights."""
    return mixed(docs)


STAGES = [("quality rules", quality), ("near duplicates", near_copies), ("benchmark passages", benchmark_passages),
          ("secrets", secrets), ("source mix", mix)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
