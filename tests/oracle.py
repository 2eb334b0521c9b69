"""Compare a Spark result with a DuckDB statement over the same Parquet tables (test helper)."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}"))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6)) if v == v.to_integral_value() or True else v
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v) if abs(v) < 2**53 else v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("list", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def rows_of_spark(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    return df.columns, [tuple(r) for r in rows]


def same_result(spark_df, sf_dir: str, sql: str) -> tuple[bool, str]:
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = duck(sf_dir, sql)
    if len(scols) != len(dcols):
        return False, f"columns differ: {scols} vs {dcols}"
    a = sorted(tuple(_norm(v) for v in r) for r in srows)
    b = sorted(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_a}; only duckdb {only_b}"
