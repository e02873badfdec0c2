"""Small plan helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.session import run_dir

# Largest derived lookup table, in bytes of its rows as JSON, that is still broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def landed(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh run folder, and return what was written."""
    path = f"{run_dir(df.sparkSession, table)}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, materialized: bool = False) -> DataFrame:
    """Mark ``small`` for a broadcast join only if its rows take at most ``max_bytes`` bytes.

    The lookup table is materialised first (a checkpoint in the shared folder),
    so the size check and the join read it once each and never recompute the large
    input it came from. Above the limit the table is returned unmarked and
    Spark plans a shuffle join instead. Pass ``materialized=True`` when the
    table was already checkpointed.
    """
    if not materialized:
        small = small.checkpoint()
    size = small.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small
