"""Time-partitioned, clustered tables with retention and partition-filter rules.

``sinks.layout`` says how such tables are stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.temporal import utc_date, utc_midnight
from tablework.sinks.layout import (
    PARTITION_COLUMN,
    PROP_CLUSTER,
    PROP_EXPIRATION_MS,
    PROP_FIELD,
    PROP_GRAIN,
    PROP_INGESTION,
    PROP_REQUIRE_FILTER,
    laid_out,
    with_partition_id,
)
from tablework.sinks.tables import create_empty, set_properties, stored_name, table_properties, write_table
from tablework.workspace import quote, sql_text


class PartitionFilterRequired(RuntimeError):
    """A read of a table marked as needing a partition filter gave no range."""


class PartitionMismatchError(ValueError):
    """Rows meant for one partition belong to another."""


def write_time_partitioned(
    df: DataFrame,
    table: str,
    field: str,
    grain: str = "DAY",
    mode: str = "append",
    cluster_by: list[str] | None = None,
    expiration_ms: int | None = None,
    require_partition_filter: bool = False,
    max_records_per_file: int | None = None,
    replaceable: bool = False,
) -> None:
    """Load ``df`` partitioned by the UTC ``grain`` of ``field``, optionally clustered.

    A ``replaceable`` table can later have all its rows replaced in one step (``sinks.tables.replace_table``).
    """
    props = {PROP_FIELD: field, PROP_GRAIN: grain.upper()}
    if cluster_by:
        props[PROP_CLUSTER] = ",".join(cluster_by)
    if expiration_ms is not None:
        props[PROP_EXPIRATION_MS] = str(int(expiration_ms))
    if require_partition_filter:
        props[PROP_REQUIRE_FILTER] = "true"
    options = {"maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else None
    write_table(df, table, mode=mode, options=options, layout=props, replaceable=replaceable)


def write_ingestion_partitioned(df: DataFrame, table: str, load_time: Column | None = None, grain: str = "DAY",
                                mode: str = "append", drop_columns: list[str] | None = None,
                                expiration_ms: int | None = None) -> None:
    """Load ``df`` into a table partitioned by load hour, day, month or year.

    ``load_time`` defaults to the current time; it may be a column so that one
    job backfills many historical loads, each row carrying its own load time.
    ``drop_columns`` names helper columns (such as that load time) not to store.
    """
    stamped = df.withColumn("partition_time", load_time if load_time is not None else F.current_timestamp())
    props = {PROP_INGESTION: "true", PROP_GRAIN: grain.upper()}
    if expiration_ms is not None:
        props[PROP_EXPIRATION_MS] = str(int(expiration_ms))
    write_table(stamped.drop(*(drop_columns or [])), table, mode=mode, layout=props)


def load_partition(df: DataFrame, table: str, pid: str, replace: bool = False) -> None:
    """Append ``df``'s rows to partition ``pid``, or replace the partition by them; others stay untouched.

    Where the table is partitioned by a field, every row must fall in ``pid`` (checked before anything is
    written).  Where it is partitioned by load time, the rows get the partition's time.  A replacement without
    rows empties the partition.
    """
    spark = df.sparkSession
    table = stored_name(spark, table)
    props = table_properties(spark, table)
    grain = props.get(PROP_GRAIN, "DAY")
    if PROP_INGESTION in props:
        df = df.withColumn("partition_time", F.lit(_partition_start(pid, grain)))
    else:
        stray = with_partition_id(df, props[PROP_FIELD], grain).where(~F.col(PARTITION_COLUMN).eqNullSafe(F.lit(pid)))
        if not stray.isEmpty():
            raise PartitionMismatchError(f"rows outside partition {pid} were given for {table}")
    cols = ", ".join(quote(c) for c in spark.table(table).columns if c != PARTITION_COLUMN)
    view = f"_partition_{uuid.uuid4().hex}"
    laid_out(df, props).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT {'OVERWRITE' if replace else 'INTO'} TABLE {quote(table)} "
                  f"PARTITION ({PARTITION_COLUMN}={sql_text(pid)}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def load_named_partitions(df: DataFrame, table: str, name_column: str, replace: bool = False) -> None:
    """Load many partitions of a table partitioned by load time at once: each row goes to the one that ``name_column`` names.

    With ``replace``, every partition named holds only these rows afterwards.  ``name_column`` itself isn't stored.
    """
    grain = table_properties(df.sparkSession, table).get(PROP_GRAIN, "DAY")
    name = F.col(name_column)
    day = F.to_date({"HOUR": F.substring(name, 1, 8), "DAY": name, "MONTH": F.concat(name, F.lit("01")), "YEAR": F.concat(name, F.lit("0101"))}[grain], "yyyyMMdd")
    hour = F.substring(name, 9, 2).cast("int") if grain == "HOUR" else F.lit(0)
    rows = df.withColumn("partition_time", F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400 + hour * 3_600)).drop(name_column)
    restate_partitions(rows, table) if replace else write_table(rows, table)


def overwrite_partition(df: DataFrame, table: str, pid: str) -> None:
    """Replace partition ``pid`` with ``df``'s rows."""
    load_partition(df, table, pid, replace=True)


def restate_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions ``df``'s rows fall in; others stay untouched.

    Uses dynamic partition overwrite, so only partitions present in ``df`` are rewritten.
    """
    spark = df.sparkSession
    table = stored_name(spark, table)
    out = laid_out(df, table_properties(spark, table))
    cols = spark.table(table).columns
    # insertInto on a catalog table takes the overwrite mode from the session only (a writer
    # option is ignored there), so it is set for this statement and restored afterwards
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        out.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def list_partitions(spark: SparkSession, table: str) -> list[str]:
    """Partition values of a table partitioned on one column (catalog metadata only)."""
    return [r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {quote(stored_name(spark, table))}").collect()]


def _partition_start(pid: str, grain: str) -> dt.datetime:
    fmt = {"HOUR": "%Y%m%d%H", "DAY": "%Y%m%d", "MONTH": "%Y%m", "YEAR": "%Y"}[grain]
    return dt.datetime.strptime(pid, fmt).replace(tzinfo=dt.timezone.utc)


def expire_partitions(spark: SparkSession, table: str, now: dt.datetime | None = None,
                      expiration_ms: int | None = None) -> list[str]:
    """Drop partitions whose start time plus the expiration span is at or before ``now``.

    Works from the catalog's partition list (metadata, one entry per partition);
    the drop is one ``ALTER TABLE`` statement.  Returns the dropped ids.
    """
    props = table_properties(spark, table)
    span = expiration_ms if expiration_ms is not None else props.get(PROP_EXPIRATION_MS)
    if span is None:
        return []
    span = dt.timedelta(milliseconds=int(span))
    now = now or dt.datetime.now(dt.timezone.utc)
    grain = props.get(PROP_GRAIN, "DAY")
    expired = [
        p for p in list_partitions(spark, table)
        if p not in ("__HIVE_DEFAULT_PARTITION__", "null") and _partition_start(p, grain) + span <= now
    ]
    if expired:
        specs = ", ".join(f"PARTITION ({PARTITION_COLUMN}={sql_text(p)})" for p in expired)
        spark.sql(f"ALTER TABLE {quote(stored_name(spark, table))} DROP IF EXISTS {specs}")
    return expired


def read_partition_range(spark: SparkSession, table: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Read the partitions of ``[start, end)`` (dates) of a partitioned table.

    The range is applied to the partition column itself, so only folders in the
    range are listed and read; on a time-partitioned table the source field is
    filtered too, and ``partition_date`` (the UTC date of the field) is added.
    A table marked as needing a partition filter refuses a read without a range.
    """
    props = table_properties(spark, table)
    df = spark.table(table)
    if start is None and end is None:
        if props.get(PROP_REQUIRE_FILTER) == "true":
            raise PartitionFilterRequired(f"{table} requires a partition filter; give a date range")
        return df
    by_load = PROP_INGESTION in props
    field, grain = "partition_time" if by_load else props[PROP_FIELD], props.get(PROP_GRAIN, "DAY")
    fmt = {"HOUR": "%Y%m%d", "DAY": "%Y%m%d", "MONTH": "%Y%m", "YEAR": "%Y"}[grain]
    first_hour, last_hour = ("00", "23") if grain == "HOUR" else ("", "")
    is_date = isinstance(df.schema[field].dataType, T.DateType)
    # Partition-id bounds prune folders; bounds on the field itself are pushed into the file scan.
    if start is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(start.strftime(fmt) + first_hour))
        df = df.where(F.col(field) >= F.lit(start if is_date else utc_midnight(start)))
    if end is not None:
        last = end - dt.timedelta(days=1)
        df = df.where(F.col(PARTITION_COLUMN) <= F.lit(last.strftime(fmt) + last_hour))
        df = df.where(F.col(field) < F.lit(end if is_date else utc_midnight(end)))
    if by_load:
        return df.drop(PARTITION_COLUMN)
    day = F.col(field) if is_date else utc_date(field)
    return df.drop(PARTITION_COLUMN).withColumn("partition_date", day)


def create_like(spark: SparkSession, table: str, schema, field: str, grain: str = "DAY") -> None:
    """Create an empty time-partitioned table for rows of ``schema``."""
    full = T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.StringType())])
    create_empty(spark, table, full, partition_by=[PARTITION_COLUMN])
    set_properties(spark, table, {PROP_FIELD: field, PROP_GRAIN: grain.upper()})
