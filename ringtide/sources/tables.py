"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtide.session import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Columns are pruned and filters pushed into the Parquet scan by Catalyst, so
    callers select only what they need after this call. The session's shared work
    folder is made sure of first, because most jobs write checkpoints there.
    """
    shared_dir(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
