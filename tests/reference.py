"""Helpers that compare a Spark job's rows with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "chat_messages",
    "legacy_chat_log",
    "sensor_readings",
    "ring_nodes",
    "ring_changes",
    "shard_keys",
    "key_lookups",
    "item_buy_counts",
    "group_offsets",
]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, bytes):
        return value.decode("utf-8")
    return value


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(duckdb_rows(tables_dir, sql))
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from DuckDB; "
            f"only in Spark: {extra}; only in DuckDB: {missing}"
        )
    return len(got)
