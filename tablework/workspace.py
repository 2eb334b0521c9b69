"""Where jobs keep the tables and files they write.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``: executors on any machine can read it back, and it
outlives a lost executor.  Each call takes a fresh sub-folder and a fresh
database, so concurrent jobs never share a name.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs write nowhere else."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, object store) before running jobs that write"
        )
    return folder.rstrip("/")


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified identifier."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Workspace:
    """A fresh folder and database for one job run."""

    spark: SparkSession
    root: str
    database: str

    def table(self, stem: str) -> str:
        return f"{self.database}.{stem}"

    def path(self, stem: str) -> str:
        return f"{self.root}/files/{stem}_{uuid.uuid4().hex[:8]}"

    def checkpoint(self, df: DataFrame, stem: str = "cut") -> DataFrame:
        """Write ``df`` to shared storage and read it back, cutting its lineage."""
        path = self.path(stem)
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    """Create a folder and database named after ``label`` plus a random suffix."""
    run = re.sub(r"[^a-z0-9_]", "_", label.lower()) + "_" + uuid.uuid4().hex[:10]
    root = f"{shared_dir(spark)}/tablework/{run}"
    database = f"tw_{run}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {sql_text(root + '/warehouse')}")
    return Workspace(spark, root, database)


def source_database(tables_dir: str) -> str:
    """Stable database name for the tables stored in one folder."""
    return "src_" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
