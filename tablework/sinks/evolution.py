"""Schema evolution on append, required columns and column descriptions.

An append may add columns, and fields inside records and arrays of records
(``allow_field_addition``) -- they go at the end and old rows read NULL in them, from
their old files -- and may turn a required column nullable (``allow_field_relaxation``).  Parquet reads make every column nullable, so the
required columns of a table are kept in a table property and checked on every
load.  Without the flags the append fails before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.types import check_required
from tablework.sinks.layout import COMPUTED, PROP_REQUIRED, folder_columns, is_partitioned, laid_out, listed
from tablework.sinks.tables import insert_rows, set_properties, show_version, stored_name, table_exists, table_properties, write_table
from tablework.workspace import quote, sql_text

INTEGERS = ("tinyint", "smallint", "int", "bigint")


class SchemaEvolutionError(ValueError):
    """An append would change the table schema without permission."""


def required_columns(spark: SparkSession, table: str) -> list[str]:
    return listed(table_properties(spark, table), PROP_REQUIRED)


def merged_type(stored: T.DataType, given: T.DataType, name: str, added: list[str]) -> T.DataType:
    """The stored type with the fields that only ``given`` has at the end of their records; their names go to ``added``.

    Fields are matched by name at every depth.  Integers may be narrower than the stored ones; any other difference is an error.
    """
    if isinstance(stored, T.StructType) and isinstance(given, T.StructType):
        fields = {f.name: f for f in given.fields}
        kept = [T.StructField(f.name, merged_type(f.dataType, fields[f.name].dataType, f"{name}.{f.name}", added) if f.name in fields else f.dataType,
                              True, f.metadata) for f in stored.fields]
        new = [f for f in given.fields if f.name not in stored.names]
        added.extend(f"{name}.{f.name}" for f in new)
        return T.StructType([*kept, *new])
    if isinstance(stored, T.ArrayType) and isinstance(given, T.ArrayType):
        return T.ArrayType(merged_type(stored.elementType, given.elementType, name, added))
    if isinstance(stored, T.MapType) and isinstance(given, T.MapType) and stored.keyType == given.keyType:
        return T.MapType(stored.keyType, merged_type(stored.valueType, given.valueType, name, added))
    have, got = stored.simpleString(), given.simpleString()
    if have == got or have in INTEGERS and got in INTEGERS[:INTEGERS.index(have)]:
        return stored
    raise SchemaEvolutionError(f"{name} is {have} in the table, not {got}")


def _set_column_types(spark: SparkSession, table: str, columns: list[T.StructField]) -> None:
    """Change the types of columns in the catalog alone.  SQL can't do that for fields inside records of such tables."""
    database, name = table.rsplit(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    jvm, session = spark.sparkContext._jvm, spark._jsparkSession
    identifier = jvm.org.apache.spark.sql.catalyst.TableIdentifier(name, jvm.scala.Option.apply(database))
    session.sessionState().catalog().alterTableDataSchema(identifier, session.parseDataType(T.StructType(columns).json()))
    spark.catalog.refreshTable(table)


def create_with_required(df: DataFrame, table: str, required: list[str]) -> None:
    """Create ``table`` from ``df`` with ``required`` columns that may hold no NULL."""
    write_table(df, table, mode="errorifexists", layout={PROP_REQUIRED: ",".join(required)})


def append_with_evolution(
    df: DataFrame,
    table: str,
    allow_field_addition: bool = False,
    allow_field_relaxation: bool = False,
) -> None:
    """Append ``df`` to an existing table, evolving its schema only when allowed.

    Columns that ``df`` lacks read NULL in its rows; for a required column that is a relaxation too.  Narrower integers are
    widened to the table's type, and rows are filed by the table's partitioning and clustering.
    All checks (new columns, type clashes, NULLs in required columns) run before
    any file is written, so a refused append changes nothing.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        write_table(df, table, mode="append")
        return
    name, shown = stored_name(spark, table), table
    stored = spark.table(name).schema
    given = {f.name: f for f in df.schema.fields}
    new = [f for f in df.schema.fields if f.name not in stored.names]
    inner: list[str] = []
    merged = [T.StructField(f.name, merged_type(f.dataType, given[f.name].dataType, f.name, inner), True, f.metadata) if f.name in given else f for f in stored.fields]
    if (new or inner) and not allow_field_addition:
        raise SchemaEvolutionError(f"append would add {[f.name for f in new] + inner} to {table}")
    props = table_properties(spark, table)
    required = listed(props, PROP_REQUIRED)
    computed = COMPUTED if is_partitioned(props) else ()
    full = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in stored.fields
                            if f.name not in df.columns and f.name not in computed])
    if allow_field_relaxation and required:
        nulls = full.agg(*[F.count_if(F.col(f"`{c}`").isNull()) for c in required]).first()
        relaxed = [c for c, n in zip(required, nulls) if n]
        props[PROP_REQUIRED] = ",".join(c for c in required if c not in relaxed)
    else:
        relaxed = []
        check_required(full, required)
    if inner:
        folders = folder_columns(spark, name)
        _set_column_types(spark, name, [f for f in merged if f.name not in folders])
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote(name)} ADD COLUMNS ({cols})")
    if name != shown and (new or inner):
        show_version(spark, shown, name)
    if relaxed:
        set_properties(spark, name, {PROP_REQUIRED: props[PROP_REQUIRED]})
    props.pop(PROP_REQUIRED, None)  # checked above
    columns = {f.name: f for f in [*merged, *new]}
    insert_rows(laid_out(full.to(T.StructType([columns[c] for c in full.columns])), props), name)


def with_descriptions(df: DataFrame, descriptions: dict[str, str] | None = None,
                      comments: dict[str, str] | None = None) -> DataFrame:
    """Attach ``description`` and ``comment`` metadata to columns."""
    descriptions, comments = descriptions or {}, comments or {}
    cols = []
    for f in df.schema.fields:
        meta = dict(f.metadata)
        if f.name in descriptions:
            meta["description"] = descriptions[f.name]
        if f.name in comments:
            meta["comment"] = comments[f.name]
        cols.append(F.col(f"`{f.name}`").alias(f.name, metadata=meta))
    return df.select(*cols)


def column_descriptions(schema: T.StructType) -> list[tuple[str, str | None]]:
    """(column, description) per column; a comment wins over a description."""
    return [(f.name, f.metadata.get("comment", f.metadata.get("description"))) for f in schema.fields]


def descriptions_frame(spark: SparkSession, table: str) -> DataFrame:
    """The stored descriptions of a table's columns as a DataFrame."""
    return spark.createDataFrame(
        column_descriptions(spark.table(table).schema), "column_name string, description string"
    )


def set_required(spark: SparkSession, table: str, columns: list[str]) -> None:
    spark.sql(
        f"ALTER TABLE {quote(table)} SET TBLPROPERTIES ({sql_text(PROP_REQUIRED)}={sql_text(','.join(columns))})"
    )
