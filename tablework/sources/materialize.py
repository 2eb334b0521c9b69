"""Saved query results, reused for identical SQL text until they expire.

The result of a SQL text is saved as a table whose name is derived from a hash
of the exact text.  The table records when it was made and when it expires
(1440 minutes later by default).  A later call with the same text within the
reuse window (15 minutes) reads the saved table and writes nothing; after it the
result is saved anew, and readers keep the earlier table until it expires.

Callers that ask for the same text at once write it once.  Creating a table fails if its name is taken, so an empty table
claims the work; the others wait for the result, or take over from a claim that is older than an hour.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablework.sinks.tables import set_properties, table_exists, table_properties
from tablework.workspace import quote, sql_text

PROP_CREATED_MS = "tablework.materialized.created_ms"
PROP_EXPIRES_MS = "tablework.materialized.expires_ms"
PROP_SQL_HASH = "tablework.materialized.sql_sha256"
PROP_CLAIMED_MS = "tablework.materialized.claimed_ms"
DEFAULT_EXPIRATION_MINUTES = 1440
REUSE_MINUTES = 15
CLAIM_MINUTES = 60
WAIT_SECONDS = 0.5


def result_name(database: str, sql: str) -> str:
    return f"{database}.result_{hashlib.sha256(sql.encode('utf-8')).hexdigest()[:24]}"


def _saved_results(spark: SparkSession, sql: str, database: str) -> list[tuple[str, int, int]]:
    """Name, creation and expiry time of the finished results of ``sql``."""
    stem, digest = result_name(database, sql).rsplit(".", 1)[1], hashlib.sha256(sql.encode("utf-8")).hexdigest()
    found = []
    for t in spark.catalog.listTables(database):
        if t.name.startswith(stem):
            props = table_properties(spark, f"{database}.{t.name}")
            if props.get(PROP_SQL_HASH) == digest:
                found.append((f"{database}.{t.name}", int(props[PROP_CREATED_MS]), int(props[PROP_EXPIRES_MS])))
    return found


def _claim(spark: SparkSession, claim: str) -> bool:
    """Try to take the name ``claim``; only one caller can have it."""
    now = int(time.time() * 1000)
    if table_exists(spark, claim):
        try:
            since = int(table_properties(spark, claim).get(PROP_CLAIMED_MS, now))
        except AnalysisException:  # released meanwhile
            return False
        if now < since + CLAIM_MINUTES * 60_000:
            return False
        spark.sql(f"DROP TABLE IF EXISTS {quote(claim)}")
    try:
        spark.sql(f"CREATE TABLE {quote(claim)} (owner string) USING parquet TBLPROPERTIES ({sql_text(PROP_CLAIMED_MS)}={sql_text(str(now))})")
    except AnalysisException as e:
        if e.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        return False
    return True


def materialize(spark: SparkSession, sql: str, database: str,
                expiration_minutes: int = DEFAULT_EXPIRATION_MINUTES, now_ms: int | None = None,
                refresh: bool = False) -> tuple[DataFrame, bool]:
    """Return the saved result of ``sql`` and whether it was (re)written now."""
    if expiration_minutes < 1:
        raise ValueError("expiration must be at least one minute")
    now = int(time.time() * 1000) if now_ms is None else now_ms
    name = result_name(database, sql)
    claim = name.replace(".result_", ".claim_")

    def reusable() -> str | None:
        return next((t for t, created, expires in _saved_results(spark, sql, database) if now < min(expires, created + REUSE_MINUTES * 60_000)), None)

    while True:
        if not refresh and (saved := reusable()):
            return spark.table(saved), False
        if _claim(spark, claim):
            break
        time.sleep(WAIT_SECONDS)
    try:
        if not refresh and (saved := reusable()):  # finished just before the claim
            return spark.table(saved), False
        for saved, _, expires in _saved_results(spark, sql, database):
            if now >= expires:
                spark.sql(f"DROP TABLE IF EXISTS {quote(saved)}")
        if table_exists(spark, name):
            name = f"{name}_{uuid.uuid4().hex[:12]}"
        spark.sql(sql).write.saveAsTable(name)
        set_properties(spark, name, {
            PROP_CREATED_MS: str(now),
            PROP_EXPIRES_MS: str(now + expiration_minutes * 60_000),
            PROP_SQL_HASH: hashlib.sha256(sql.encode("utf-8")).hexdigest(),
        })
        return spark.table(name), True
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote(claim)}")


def drop_expired(spark: SparkSession, database: str, now_ms: int | None = None) -> list[str]:
    """Drop every saved result of ``database`` whose expiry time has passed."""
    now = int(time.time() * 1000) if now_ms is None else now_ms
    dropped = []
    for t in spark.catalog.listTables(database):
        if not t.name.startswith("result_"):
            continue
        name = f"{database}.{t.name}"
        expires = table_properties(spark, name).get(PROP_EXPIRES_MS)
        if expires is not None and int(expires) <= now:
            spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
            dropped.append(name)
    return dropped
