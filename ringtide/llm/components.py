"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import stored


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` links that connect the same nodes as all ``(left, right)`` do.

    Nodes are numbered from 0 to ``n - 1``; each one is linked to the smallest
    node it can reach. Lets a task report a dense group without its pairs.
    """
    lowest = np.arange(n)
    while True:
        low = np.minimum(lowest[left], lowest[right])
        nearer = lowest.copy()
        np.minimum.at(nearer, left, low)
        np.minimum.at(nearer, right, low)
        nearer = nearer[nearer]
        if np.array_equal(nearer, lowest):
            break
        lowest = nearer
    nodes = np.flatnonzero(lowest != np.arange(n))
    return nodes, lowest[nodes]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` holds two bigint columns, ``a`` and ``b``; nulls and links of a node
    to itself are ignored, direction and repetition don't matter. Every round
    points each node's larger neighbours, then its smaller ones, to the smallest,
    so a component becomes a star after a number of rounds that grows with the
    logarithm of its size. Rounds are written to the shared work folder.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest")
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(larger.distinct(), "larger-star")
        lowest = stored(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        smaller = edges.join(lowest, "u")
        edges = stored(
            smaller.select("u", F.col("low").alias("v"))
            .unionByName(smaller.select(F.col("v").alias("u"), F.col("low").alias("v")))
            .where("u != v")
            .distinct(),
            "smaller-star",
        )
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = now
