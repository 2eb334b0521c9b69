"""How a table lays out its rows: partitions, clustering and required columns.

The settings are table properties.  Every load passes its rows through ``laid_out``, so an append, a staged load or a
stream that names no partitioning files its rows like the table's first load.

A table partitioned by a field stores the ``partition_id`` of that field (``yyyyMMddHH``, ``yyyyMMdd``, ``yyyyMM`` or ``yyyy``
by grain, in UTC) and writes one folder per id.  A table partitioned by load time stores ``partition_time`` (load time
truncated to the grain) and ``partition_date`` too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.temporal import date_partition_id, grain_start, partition_id, utc_date
from tablework.functions.types import RequiredFieldError, check_required

PARTITION_COLUMN = "partition_id"
#: Columns that a load computes where the rows don't bring them.
COMPUTED = (PARTITION_COLUMN, "partition_time", "partition_date")

PROP_FIELD = "tablework.partition.field"
PROP_GRAIN = "tablework.partition.grain"
PROP_INGESTION = "tablework.partition.ingestion"
PROP_EXPIRATION_MS = "tablework.partition.expiration_ms"
PROP_REQUIRE_FILTER = "tablework.partition.require_filter"
PROP_CLUSTER = "tablework.clustering.fields"
PROP_REQUIRED = "tablework.required"
PARTITIONING = (PROP_FIELD, PROP_GRAIN, PROP_INGESTION)
LAYOUT = (*PARTITIONING, PROP_EXPIRATION_MS, PROP_REQUIRE_FILTER, PROP_CLUSTER)


class LayoutMismatchError(ValueError):
    """A load names another partitioning than the table has, or lacks the column it is partitioned by."""


def listed(settings: dict[str, str], key: str) -> list[str]:
    """The column names kept under ``key``."""
    return [c for c in settings.get(key, "").split(",") if c]


def is_partitioned(settings: dict[str, str]) -> bool:
    return PROP_FIELD in settings or PROP_INGESTION in settings


def check_partitioning(stored: dict[str, str], wanted: dict[str, str] | None) -> None:
    """Refuse a load that asks for another field or grain than the table's."""
    if wanted and is_partitioned(wanted):
        have, want = ({k: s.get(k) for k in PARTITIONING} for s in (stored, wanted))
        if have != want:
            raise LayoutMismatchError(f"the table is partitioned by {have}, not {want}")


def with_partition_id(df: DataFrame, field: str, grain: str = "DAY") -> DataFrame:
    """Add the ``partition_id`` of ``field`` at ``grain``."""
    if field not in df.columns:
        raise LayoutMismatchError(f"rows lack the partitioning column {field}")
    is_date = isinstance(df.schema[field].dataType, T.DateType)
    return df.withColumn(PARTITION_COLUMN, (date_partition_id if is_date else partition_id)(F.col(f"`{field}`"), grain))


def with_partition(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Add the partition columns that ``settings`` ask for."""
    grain = settings.get(PROP_GRAIN, "DAY")
    if PROP_FIELD in settings:
        return with_partition_id(df, settings[PROP_FIELD], grain)
    if PROP_INGESTION in settings:
        loaded = F.col("partition_time") if "partition_time" in df.columns else F.current_timestamp()
        df = df.withColumn("partition_time", grain_start(loaded, grain))
        return df.withColumn("partition_date", utc_date("partition_time")).withColumn(PARTITION_COLUMN, partition_id("partition_time", grain))
    return df


def cluster(df: DataFrame, partition_cols: list[str], cluster_by: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on (partition columns, clustering columns) and sort each task.

    Each task then holds one contiguous key range, so within a table partition the files' key ranges overlap only at a
    shared boundary value and every file is sorted.  Range bounds are sampled, so a large table partition spreads over
    several tasks while small ones share a task.  A hash of the row's fixed-width columns is the last range key: a single
    heavy key value (say one station with a third of a day's trips) can then split over several tasks, and the sampling
    pass reads no texts.
    """
    keys = [F.col(f"`{c}`") for c in partition_cols + cluster_by]
    narrow = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.DateType, T.TimestampType))]
    range_keys = keys + [F.xxhash64(*[F.col(f"`{c}`") for c in narrow or df.columns])]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *range_keys).sortWithinPartitions(*keys)


def laid_out(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """The rows as a table with these settings stores them; refuses NULLs in required columns."""
    required = listed(settings, PROP_REQUIRED)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise RequiredFieldError(f"required columns are missing: {missing}")
    check_required(df, required)
    folders = [PARTITION_COLUMN] if is_partitioned(settings) else []
    cluster_by = listed(settings, PROP_CLUSTER)
    df = with_partition(df, settings)
    return cluster(df, folders, cluster_by) if folders or cluster_by else df


def one_of(column: Column, values: list) -> Column:
    """Whether ``column`` is one of ``values``, where NULL equals NULL; true or false for every row."""
    found = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return found | column.isNull() if None in values else found


def folder_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns whose values name a table's folders."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
