"""Dense 0-based row numbers in a global order, without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order (a distributed
sort), checkpointed so that partitions and their order are fixed even if
executors are lost, and numbered as (rows in earlier partitions) + (position in
the partition). Only one row per partition reaches the prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_index(df: DataFrame, order_cols: list[str], name: str = "row_index") -> DataFrame:
    """``df`` plus a bigint column ``name``: 0, 1, 2, ... in ``order_cols`` order.

    Needs ``spark.checkpoint.dir``. Ties in ``order_cols`` are numbered in an
    arbitrary but fixed order; pass a unique key to make the numbering exact.
    """
    ordered = df.orderBy(*order_cols).checkpoint()
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_mono", "_pos", "_start")
    )
