"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Each of several tables cuts the space by random hyperplanes; the signs are a
vector's code, and vectors with equal codes meet in a bucket. Inside a bucket all
cosines are computed exactly. The number of tables follows from the threshold, so
that a pair just at it is missed in all tables with probability ``miss`` at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import group_slices, stored, whole_groups
from ringtide.llm.components import connected_components, spanning_links

TILE = 1024  # vectors of a bucket that meet in one comparison, about


def tables_needed(threshold: float, bits: int, miss: float) -> int:
    """Hash tables after which a pair at ``threshold`` is still unseen with probability ``miss``."""
    agree = (1 - np.arccos(threshold) / np.pi) ** bits
    return int(np.ceil(np.log(miss) / np.log1p(-agree)))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(tables: int, bits: int):
    """Each vector's codes: the signs of its products with random directions, the same in every task."""

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                planes = np.random.default_rng(int(size)).standard_normal((int(size), tables * bits))
                signs = (_unit(part["vector"]) @ planes > 0).reshape(len(part), tables, bits)
                yield part.assign(codes=list((signs @ (1 << np.arange(bits))).astype(np.int32)))

    return coded


def _compare(threshold: float):
    """Exact cosines within each bucket or pair of its tiles: link counts and spanning links."""
    keys = ["size", "table", "code", "low_tile", "high_tile"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            found = []
            for rows in group_slices(frame, keys):
                group = frame.iloc[rows]
                if len(group) < 2:
                    continue
                first = group.iloc[0]
                unit, tile = _unit(group["vector"]), group["tile"].to_numpy()
                left, right = np.flatnonzero(tile == first["low_tile"]), np.flatnonzero(tile == first["high_tile"])
                i, j = np.nonzero(unit[left] @ unit[right].T >= threshold)
                i, j = left[i], right[j]
                if first["low_tile"] == first["high_tile"]:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                # A pair that met in an earlier table was counted there.
                codes = np.stack(group["codes"].to_numpy())[:, : first["table"]]
                new = ~(codes[i] == codes[j]).any(axis=1)
                i, j = i[new], j[new]
                ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                nodes, roots = spanning_links(len(ids), i, j)
                found.append(pd.DataFrame({"a": ids, "b": ids, "n_links": links.astype(np.int64)})[links > 0])
                found.append(pd.DataFrame({"a": ids[nodes], "b": ids[roots], "n_links": 0}))
            if found:
                yield pd.concat(found, ignore_index=True)

    return compare


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, bits: int = 12, miss: float = 0.001, tile: int = TILE
) -> DataFrame:
    """Per row, ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``embeddings`` needs ``vec_id`` (unique) and ``embedding`` (an array of
    numbers); other columns are ignored. Vectors are linked if their cosine is
    ``threshold`` or more; ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest ``vec_id`` reachable. Equal vectors are compared
    once and counted as often as they occur. Vectors of different lengths are
    never linked, nor are those that are null, empty, all zero, or hold a null or
    a number that isn't finite. Buckets of any size are compared whole, in tiles.
    """
    tables = tables_needed(threshold, bits, miss)
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    # Two 64-bit hashes stand for the vector itself.
    same = F.when(usable, F.struct(F.xxhash64(vector).alias("h"), F.xxhash64(F.lit(1), vector).alias("g")))
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"), same.alias("same"))
    distinct = stored(
        rows.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .where("vec_id IS NOT NULL")
        .withColumn("size", F.size("vector")),
        "distinct-vectors",
    )
    coded = stored(
        distinct.select("vec_id", "copies", "vector", "size").mapInPandas(
            _codes(tables, bits), "vec_id bigint, copies bigint, vector array<double>, size int, codes array<int>"
        ),
        "codes",
    )
    bucket = ["size", "table", "code"]
    split = (
        coded.select("size", F.posexplode("codes").alias("table", "code"))
        .groupBy(*bucket)
        .agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
        .where("tiles > 1")
    )
    met = (
        coded.select("*", F.posexplode("codes").alias("table", "code"))
        .join(stored(split, "large-buckets"), bucket, "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low_tile", F.least("tile", "other"))
        .withColumn("high_tile", F.greatest("tile", "other"))
        .drop("tiles", "other")
    )
    keys = [*bucket, "low_tile", "high_tile"]
    found = stored(
        met.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_compare(threshold), "a bigint, b bigint, n_links bigint"),
        "vector-links",
    )
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n_links").alias("others"))
    groups = connected_components(found.where("a != b").select("a", "b")).withColumnRenamed("node", "vec_id")
    classes = stored(
        distinct.select("same", "vec_id", "copies")
        .join(links, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            F.col("same").alias("_same"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "vector-classes",
    )
    return rows.join(classes, F.col("same") == F.col("_same"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
