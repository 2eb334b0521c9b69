"""Loads through staged files.

Rows are first written to a staging folder in Parquet (the default), ORC or
Avro; the table is then loaded from the stage files carrying that format's
suffix only, so stray files in the stage are ignored.  A temporary stage is
removed after success and after failure; a persistent stage is kept, and a
persistent path that already exists fails the load before anything is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablework.sinks import paths
from tablework.sinks.tables import write_table

# Staging formats, the Spark source that writes each, and the data-file suffix.
STAGE_FORMATS = {
    "parquet": ("parquet", ".parquet"),
    "orc": ("orc", ".orc"),
    "avro": ("avro", ".avro"),
}
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def spark_format(spark: SparkSession, fmt: str) -> str:
    """The source name Spark accepts for ``fmt``.

    Avro is addressed by its class name, which resolves whether or not the
    short name ``avro`` is registered in this deployment.
    """
    return AVRO_CLASS if fmt == "avro" else fmt


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``df`` as files of a staging format."""
    if fmt not in STAGE_FORMATS:
        raise ValueError(f"unknown staging format {fmt!r}; use one of {sorted(STAGE_FORMATS)}")
    df.write.format(spark_format(df.sparkSession, fmt)).mode(mode).save(path)


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read only the files of ``fmt`` under ``path`` (by suffix)."""
    suffix = STAGE_FORMATS[fmt][1]
    reader = spark.read.format(spark_format(spark, fmt)).option("pathGlobFilter", f"*{suffix}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def staged_load(
    df: DataFrame,
    table: str,
    stage_root: str | None = None,
    fmt: str = "parquet",
    mode: str = "append",
    persistent_path: str | None = None,
) -> str:
    """Load ``df`` into ``table`` through staged files; returns the stage used.

    ``stage_root`` is a temporary location: a fresh folder is made under it and
    removed afterwards.  ``persistent_path`` is kept; it must not exist yet.
    When both are given the temporary location wins.
    """
    spark = df.sparkSession
    if stage_root is None and persistent_path is None:
        raise ValueError("a staged load needs a temporary or a persistent stage location")
    temporary = stage_root is not None
    if temporary:
        stage = f"{stage_root.rstrip('/')}/stage_{uuid.uuid4().hex}"
    else:
        stage = persistent_path
        if paths.exists(spark, stage):
            raise FileExistsError(f"persistent stage {stage} already exists")
    try:
        write_files(df, stage, fmt)
        staged = read_files(spark, stage, fmt, schema=df.schema)
        write_table(staged, table, mode=mode)
    finally:
        if temporary:
            paths.remove_own(spark, stage)
    return stage
