"""Type jobs: conformance, decimals, date-times, tagged text, ML types, projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions import mltypes, tagged
from tablework.functions.temporal import (
    local_datetime_text,
    micros_of_day,
    micros_text,
    parse_local_datetime,
    utc_date,
    utc_iso_text,
)
from tablework.functions.types import conform_numeric as numeric_col
from tablework.functions.types import conform_repeated as drop_null_elements
from tablework.functions.types import conform_types as widen
from tablework.functions.types import RequiredFieldError, null_counts, numeric_text
from tablework.sinks.evolution import create_with_required
from tablework.sinks.staged import staged_load
from tablework.sinks.tables import write_table
from tablework.sources.catalog import read_table
from tablework.workspace import new_workspace

RECORDS = "typed_records"


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records widened to warehouse types at every depth."""
    return widen(read_table(spark, tables_dir, RECORDS))


def conform_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts held exactly as DECIMAL(38,9), with their plain nine-decimal text."""
    recs = read_table(spark, tables_dir, RECORDS)
    amount = numeric_col("amount", "amount", recs.schema["amount"].dataType)
    return recs.select("rec_id", amount.alias("amount"), numeric_text(amount).alias("amount_text"))


CONFORM_NUMERIC_SQL = (
    "SELECT rec_id, CAST(amount AS DECIMAL(38,9)) AS amount, "
    "CAST(CAST(amount AS DECIMAL(38,9)) AS VARCHAR) AS amount_text FROM typed_records"
)


def datetime_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-less date-time text parsed and re-formatted; timestamps as UTC text."""
    recs = read_table(spark, tables_dir, RECORDS)
    value = parse_local_datetime("dt")
    return recs.select("rec_id", value.alias("dt_value"), local_datetime_text(value).alias("dt_text"),
                       utc_iso_text("ts").alias("ts_text"))


def time_micros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of day of ts in microseconds (UTC), and tm as HH:mm:ss.SSSSSS."""
    recs = read_table(spark, tables_dir, RECORDS)
    return recs.select("rec_id", micros_of_day("ts").alias("ts_time"),
                       F.when(F.col("tm").isNotNull(), micros_text("tm")).alias("tm_text"))


TIME_MICROS_SQL = """
SELECT rec_id,
  CAST(((epoch_us(ts) % 86400000000) + 86400000000) % 86400000000 AS BIGINT) AS ts_time,
  CASE WHEN tm IS NULL THEN NULL ELSE
    lpad(CAST(tm // 3600000000 AS VARCHAR), 2, '0') || ':' || lpad(CAST((tm // 60000000) % 60 AS VARCHAR), 2, '0')
    || ':' || lpad(CAST((tm // 1000000) % 60 AS VARCHAR), 2, '0') || '.' || lpad(CAST(tm % 1000000 AS VARCHAR), 6, '0')
  END AS tm_text
FROM typed_records
"""


def geography_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WKT locations written with a geography mark and read back unchanged."""
    ws = new_workspace(spark, "geography_text")
    recs = read_table(spark, tables_dir, RECORDS).select("rec_id", "location")
    table = ws.table("locations")
    write_table(tagged.mark(recs, "location", tagged.GEOGRAPHY), table, mode="errorifexists")
    return spark.table(table)


GEOGRAPHY_TEXT_SQL = "SELECT rec_id, location FROM typed_records"


def big_numeric_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """76-digit decimal text validated, marked, written and read back unchanged."""
    ws = new_workspace(spark, "big_numeric_carry")
    recs = read_table(spark, tables_dir, RECORDS).select(
        "rec_id", "big_value", F.col("nums.big_pi").alias("big_pi"))
    table = ws.table("big_numbers")
    write_table(tagged.require_big_decimals(recs, ["big_value", "big_pi"]), table, mode="errorifexists")
    return spark.table(table)


BIG_NUMERIC_CARRY_SQL = "SELECT rec_id, big_value, nums.big_pi AS big_pi FROM typed_records"

STAGE_FORMATS = ("parquet", "orc", "avro")


def all_types_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed records through each staged format (Parquet, ORC, Avro), read back."""
    ws = new_workspace(spark, "all_types_roundtrip")
    conformed = widen(read_table(spark, tables_dir, RECORDS))
    parts = []
    for fmt in STAGE_FORMATS:
        table = ws.table(f"records_{fmt}")
        staged_load(conformed, table, stage_root=ws.root + "/stage", fmt=fmt)
        parts.append(spark.table(table).select(F.lit(fmt).alias("format"), *conformed.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_repeated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrays with NULL elements removed at every depth."""
    recs = read_table(spark, tables_dir, RECORDS).select("rec_id", "int_arr", "int_struct_arr", "friends")
    return drop_null_elements(recs, ["int_arr", "int_struct_arr", "friends"])


REQUIRED_RECORD_COLUMNS = ["rec_id", "flag", "day"]


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required columns; a load with any NULL there is refused."""
    recs = read_table(spark, tables_dir, RECORDS)
    counts = null_counts(recs, REQUIRED_RECORD_COLUMNS).collect()
    table = new_workspace(spark, "validate_required").table("records")
    try:
        load_required(recs, table, REQUIRED_RECORD_COLUMNS)
    except RequiredFieldError:
        refused = True
    else:
        refused = False
    if refused != any(r.null_count for r in counts) or refused == spark.catalog.tableExists(table):
        raise RuntimeError("the load and the NULL counts disagree")
    return spark.createDataFrame(counts, "column_name string, null_count bigint")


def load_required(df: DataFrame, table: str, required: list[str]) -> None:
    """Load ``df`` only when its required columns hold no NULL (nothing is written otherwise)."""
    create_with_required(df, table, required)


VALIDATE_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM typed_records"
    for c in REQUIRED_RECORD_COLUMNS
)


def ml_vector_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features as dense vectors, stored as marked records, read back as vectors."""
    ws = new_workspace(spark, "ml_vector_roundtrip")
    recs = read_table(spark, tables_dir, RECORDS)
    vectors = recs.select("rec_id", mltypes.dense_vector("features").alias("features"))
    path = ws.path("vectors")
    mltypes.to_records(vectors).write.parquet(path)
    return mltypes.read_restored(spark, path)


def ml_matrix_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features as 4x4 column-major matrices, stored as marked records, read back."""
    ws = new_workspace(spark, "ml_matrix_roundtrip")
    recs = read_table(spark, tables_dir, RECORDS).where(F.col("features").isNotNull())
    matrices = recs.select("rec_id", mltypes.dense_matrix("features", 4, 4).alias("matrix"))
    path = ws.path("matrices")
    mltypes.mark_record(matrices, "matrix", mltypes.MATRIX).write.parquet(path)
    return mltypes.read_restored(spark, path)


def scalar_expressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One projection of trips using case, length, patterns, year, rounding, casts, CASE and arrays."""
    trips = read_table(spark, tables_dir, "bike_trips")
    d = F.col("duration_sec")
    # duration / 60 rounded half away from zero to tenths, in exact integer arithmetic
    tenths = F.call_function("div", F.abs(d) + F.lit(3), F.lit(6))
    minutes = (F.signum(d) * tenths).cast("double") / F.lit(10.0)
    ends = F.array("start_station_id", "end_station_id")
    zip_trim = F.regexp_replace(F.col("zip_code"), r"^\s+|\s+$", "")
    return trips.select(
        "trip_id",
        F.lower("subscriber_type").alias("sub_lower"),
        F.length("start_station_name").alias("name_len"),
        F.year(utc_date("start_date")).alias("start_year"),
        minutes.alias("minutes"),
        F.when(d > 3600, "long").when(d >= 0, "short").otherwise("invalid").alias("is_long"),
        (~F.col("start_station_name").like("%Plaza%")).alias("not_plaza"),
        ends.alias("ends"),
        ends.getItem(1).alias("end_id"),
        F.when(zip_trim.rlike("^[0-9]+$"), zip_trim.try_cast("bigint")).alias("zip5"),
    )
