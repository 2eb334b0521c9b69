"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tablework.workspace import shared_dir


def fresh_path(spark, stem: str) -> str:
    """A new path under the shared folder; no two calls give the same one."""
    return f"{shared_dir(spark)}/tablework/llm/{stem}_{uuid.uuid4().hex}"


def saved(df: DataFrame, stem: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so a lost executor costs no earlier stage."""
    path = fresh_path(df.sparkSession, stem)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
