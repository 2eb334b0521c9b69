"""Loading DataFrames into catalog tables.

The save modes follow their usual meaning: ``append`` adds rows (creating a
missing table), ``overwrite`` replaces all rows, ``errorifexists`` writes only
a new table, ``ignore`` does nothing when the table exists.  On top of that:

* create-never refuses a missing table before anything is written;
* rows are filed by the table's own partitioning and clustering, and its required columns are checked;
* an overwrite keeps the table's partitioning and properties (Spark's own overwrite drops them);
* a direct write checks the schema for exact equality and relies on the file
  commit protocol, so rows become visible only when the whole job commits;
* ``replace_table`` fills a separate location, audits it and swaps it in with
  one catalog change, so readers see all old or all new rows;
* ``reconciled_load`` counts the rows sent while writing and fails when the
  stored count differs.

The catalog keeps a location for each partition, so no single change could move a partitioned table to new files.  A table
made with ``replaceable=True`` is therefore a view, with the table's name, of the version that holds its rows.  Every function
here works on that version, and a replacement writes another and points the view at it.  Earlier versions stay for readers
that still hold them, as tables named ``<table>__<id>``, until their owner drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.sinks.layout import COMPUTED, LAYOUT, PARTITION_COLUMN, check_partitioning, folder_columns, is_partitioned, laid_out
from tablework.workspace import quote, sql_text

SAVE_MODES = {"append", "overwrite", "errorifexists", "error", "ignore"}
CREATE_IF_NEEDED = "CREATE_IF_NEEDED"
CREATE_NEVER = "CREATE_NEVER"

# Properties Spark maintains itself; never copied back after an overwrite.
_SPARK_PROPERTIES = ("spark.sql.", "transient_lastDdlTime", "option.", "owner", "provider", "location", "external",
                     "is_managed_location")


class TableMissingError(RuntimeError):
    """The destination table does not exist and may not be created."""


class SchemaMismatchError(ValueError):
    """The rows' schema differs from the destination table's."""


class ReconciliationError(RuntimeError):
    """The stored row count differs from the number of rows sent."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


_SHOWS = "SELECT * FROM "


def stored_name(spark: SparkSession, table: str) -> str:
    """The table that holds the rows of ``table``: itself, or the version that a replaceable table shows."""
    if spark.catalog.getTable(table).tableType == "VIEW":
        text = next((r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect() if r.col_name == "View Text"), "")
        shown = text.removeprefix(_SHOWS).replace("`", "")
        if shown.startswith(f"{table}__"):
            return shown
    return table


def show_version(spark: SparkSession, table: str, version: str) -> None:
    """Let the replaceable ``table`` show ``version``, in one catalog change, with all columns that it has now."""
    verb = "ALTER" if table_exists(spark, table) else "CREATE"
    spark.sql(f"{verb} VIEW {quote(table)} AS {_SHOWS}{quote(version)}")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(stored_name(spark, table))}").collect()
    return {r.key: r.value for r in rows if not r.key.startswith(_SPARK_PROPERTIES)}


def set_properties(spark: SparkSession, table: str, props: dict[str, str]) -> None:
    if props:
        pairs = ", ".join(f"{sql_text(k)}={sql_text(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {quote(stored_name(spark, table))} SET TBLPROPERTIES ({pairs})")


def unset_property(spark: SparkSession, table: str, key: str) -> None:
    spark.sql(f"ALTER TABLE {quote(stored_name(spark, table))} UNSET TBLPROPERTIES IF EXISTS ({sql_text(key)})")


def create_empty(spark: SparkSession, table: str, schema, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Create an empty table with ``schema`` (a StructType)."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    create_disposition: str = CREATE_IF_NEEDED,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    layout: dict[str, str] | None = None,
    replaceable: bool = False,
) -> None:
    """Load ``df`` into ``table`` under a save mode and a create rule.

    ``layout`` holds the settings of ``sinks.layout`` for a new or overwritten table.  An append follows the table's own
    and refuses another partitioning, and columns that the table lacks; without ``layout``, an overwrite keeps the
    table's too.  ``replaceable`` makes a new table one whose rows an overwrite or ``replace_table`` swaps in one step.
    """
    spark = df.sparkSession
    mode = mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    exists = table_exists(spark, table)
    if create_disposition == CREATE_NEVER and not exists:
        raise TableMissingError(f"table {table} does not exist and create disposition is CREATE_NEVER")
    if mode == "ignore" and exists:
        return
    kept = table_properties(spark, table) if exists and mode in ("append", "overwrite") else {}
    if exists and mode == "append":
        check_partitioning(kept, layout)
        insert_rows(laid_out(df, kept), table, options)
        set_properties(spark, table, layout or {})
        return
    if layout and is_partitioned(layout):
        kept = {k: v for k, v in kept.items() if k not in LAYOUT}
    settings = kept | (layout or {})
    if not exists and replaceable or exists and mode == "overwrite" and stored_name(spark, table) != table:
        version = f"{table}__{uuid.uuid4().hex[:12]}"
        write_table(df, version, "errorifexists", fmt=fmt, partition_by=partition_by, options=options, layout=settings)
        show_version(spark, table, version)
        return
    rows = laid_out(df, settings)
    if is_partitioned(settings):
        folders = [PARTITION_COLUMN]
    else:
        folders = partition_by or (folder_columns(spark, table) if exists and mode == "overwrite" else [])
    writer = rows.write.format(fmt).mode(mode).options(**(options or {}))
    if folders:
        writer = writer.partitionBy(*folders)
    writer.saveAsTable(table)
    set_properties(spark, table, settings)


def insert_rows(rows: DataFrame, table: str, options: dict[str, str] | None = None) -> None:
    """Append into the existing definition: columns by name, layout as stored.  Columns that the table lacks are refused."""
    table = stored_name(rows.sparkSession, table)
    stored = rows.sparkSession.table(table).columns
    unknown = {c.lower() for c in rows.columns} - {c.lower() for c in stored}
    if unknown:
        raise SchemaMismatchError(f"{table} has no columns {sorted(unknown)}; an append that may add them is append_with_evolution")
    rows.select(*[F.col(f"`{c}`") for c in stored]).write.options(**(options or {})).insertInto(table)


def write_direct(df: DataFrame, table: str) -> None:
    """Append rows straight into an existing table whose schema must match exactly.

    Names, order and types are compared before any task starts; Spark's commit
    protocol publishes the new files only when every task has succeeded.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise TableMissingError(f"direct writes need an existing table; {table} is missing")
    computed = [c for c in COMPUTED if c not in df.columns] if is_partitioned(table_properties(spark, table)) else []
    # type names say nothing of whether values inside arrays may be NULL, which files can't promise anyway
    want = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields if f.name not in computed]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        raise SchemaMismatchError(f"schema {got} differs from table {table}: {want}")
    write_table(df, table)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that a table's catalog entry names."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect():
        if row.col_name == "Location":
            return row.data_type
    raise RuntimeError(f"no location for {table}")


class NotReplaceableError(ValueError):
    """A partitioned table can only be replaced in one step if it was made replaceable."""


def replace_table(df: DataFrame, table: str, staging_root: str | None = None, fmt: str = "parquet",
                  expected_rows: int | None = None, target: str | None = None) -> int:
    """Replace all rows of a table atomically; returns their number.

    The new rows go to a separate place; the stored files are then read back and counted, and compared with
    ``expected_rows`` (a count of ``df`` by default); only then does one catalog change swap them in.  A failure
    before that leaves the table on its old files, and these stay for readers still holding them.

    An unpartitioned table is pointed at the new location, ``target`` (a fresh folder under ``staging_root`` by default).  A
    replaceable table shows a new version with the same partitioning, clustering and properties.  Other partitioned tables are refused.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise TableMissingError(f"cannot replace missing table {table}")
    stored = stored_name(spark, table)
    if stored == table and folder_columns(spark, table):
        raise NotReplaceableError(f"{table} is partitioned; only tables made with replaceable=True can be replaced in one step")
    if expected_rows is None:
        expected_rows = df.count()
    if stored != table:
        version = f"{table}__{uuid.uuid4().hex[:12]}"
        write_table(df, version, "errorifexists", fmt=fmt, partition_by=folder_columns(spark, stored), layout=table_properties(spark, stored))
        n_stored = spark.table(version).count()
    else:
        target = target or f"{staging_root.rstrip('/')}/replace_{uuid.uuid4().hex}"
        df.write.format(fmt).save(target)
        n_stored = spark.read.format(fmt).load(target).count()
    if expected_rows != n_stored:
        raise ReconciliationError(f"replacement stored {n_stored} rows but {expected_rows} were sent")
    if stored != table:
        show_version(spark, table, version)
    else:
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION {sql_text(target)}")
        spark.sql(f"REFRESH TABLE {quote(table)}")
    return n_stored


def _counting_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings and tables; what it observes of its writes leaves the caller's session alone."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def reconciled_load(df: DataFrame, table: str, mode: str = "errorifexists", fmt: str = "parquet") -> tuple[int, int]:
    """Write ``df`` while counting its rows, then count the rows stored.  Returns ``(rows_sent, rows_stored)``.

    The source is read once: the rows are counted on their way to the files, and the stored ones from the files' own counts.
    Raises ReconciliationError (after dropping a table it created) when the counts differ.
    """
    spark = df.sparkSession
    existed = table_exists(spark, table)
    before = spark.table(table).count() if existed else 0
    name, sent = f"load_{uuid.uuid4().hex}", Observation()
    df.createGlobalTempView(name)
    try:
        rows = _counting_session(spark).table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}")
        write_table(rows.observe(sent, F.count(F.lit(1)).alias("rows")), table, mode=mode, fmt=fmt)
    finally:
        spark.catalog.dropGlobalTempView(name)
    n_sent = sent.get["rows"]
    spark.sql(f"REFRESH TABLE {quote(table)}")
    n_stored = spark.table(table).count() - (before if mode == "append" else 0)
    if n_sent != n_stored:
        if not existed:
            spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
        raise ReconciliationError(f"{table}: sent {n_sent} rows, stored {n_stored}")
    return n_sent, n_stored


def row_keys(a: DataFrame, b: DataFrame) -> list[Column]:
    """Columns that are equal for equal rows of ``a`` and ``b``, and tell different rows apart.

    Plain values are taken together as two 64-bit hashes, which take far less room than the row.  A hash skips NULLs, so it
    also covers which values are NULL.  Nested columns, and those whose type differs between ``a`` and ``b``, stay as they are.
    """
    nested = (T.ArrayType, T.StructType, T.MapType, T.UserDefinedType, T.VariantType)
    other = b.select(*[F.col(f"`{c}`") for c in a.columns]).schema
    plain = [f.name for f, g in zip(a.schema, other) if f.dataType == g.dataType and not isinstance(f.dataType, nested)]
    values = [F.col(f"`{c}`").isNull() for c in plain] + [F.col(f"`{c}`") for c in plain]
    hashes = [F.xxhash64(F.lit(i), *values).alias(f"_hash_{i}") for i in range(2)] if plain else []
    return hashes + [F.col(f"`{c}`") for c in a.columns if c not in plain]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same multiset of rows.

    Each side is counted per distinct row, by ``row_keys``, and the two counts are compared with a
    full outer join, a single shuffle of pre-aggregated keys.
    """
    keys = row_keys(a, b)
    ca = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_a"))
    cb = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_b"))
    cond = [ca[f"`{c}`"].eqNullSafe(cb[f"`{c}`"]) for c in ca.columns[:-1]]
    diff = ca.join(cb, cond, "full_outer").where(~F.coalesce(ca["_n_a"], F.lit(0)).eqNullSafe(F.coalesce(cb["_n_b"], F.lit(0))))
    return diff.limit(1).count() == 0
