"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are grouped by the number of ones in their upper and lower
halves and cut into tiles. Two fingerprints can't differ in ``radius`` bits or
fewer if these counts differ by more, so only tiles within the radius meet. Such
a pair of tiles is compared whole with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import stored
from ringtide.llm.components import connected_components, spanning_links

TILE = 8192  # fingerprints in a tile, about
STRIP = 128  # rows of a tile that are compared at a time


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, 0 if it has no words.

    A-Z count as lower case, ASCII white space separates words. Each run of
    ``shingle_words`` words is hashed with XXH64 (seed 42); a bit of the result is
    1 if it is 1 in over half of the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) of every row; null texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        hashed, "doc_id bigint, fingerprint bigint"
    )


def _near(radius: int):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for mine, theirs in zip(frame["mine"], frame["theirs"]):
                both = np.concatenate([mine, theirs]).astype(np.int64).view(np.uint64)
                left, right = both[: len(mine)], both[len(mine) :]
                nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for start in range(0, len(left), STRIP):
                    differing = np.bitwise_count(left[start : start + STRIP, None] ^ right[None, :])
                    i, j = np.nonzero(differing <= radius)
                    if len(i):
                        node, root = spanning_links(len(both), i + start, j + len(left))
                        nodes.append(node)
                        roots.append(root)
                a, b = both[np.concatenate(nodes)], both[np.concatenate(roots)]
                if (a != b).any():
                    yield pd.DataFrame({"a": a[a != b].view(np.int64), "b": b[a != b].view(np.int64)})

    return compare


def near_fingerprints(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart.

    ``distinct`` has one column, ``fingerprint``. Dense groups are reported by
    spanning links rather than by all their pairs.
    """
    counted = distinct.select(
        "fingerprint",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).alias("low"),
    )
    # 33 x 33 counts at most, whatever the input.
    sizes = F.broadcast(counted.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles")))
    tiles = stored(
        counted.join(sizes, ["high", "low"])
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .groupBy("high", "low", "tile")
        .agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )
    steps = [
        (high, low)
        for high in range(radius + 1)
        for low in range(-radius, radius + 1)
        if high + abs(low) <= radius and (high > 0 or low >= 0)
    ]
    near = F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.lit(low).alias("l")) for h, low in steps]))
    mine = (
        tiles.select("high", "low", "tile", F.col("prints").alias("mine"), near.alias("step"))
        .select((F.col("high") + F.col("step.h")).alias("high"), (F.col("low") + F.col("step.l")).alias("low"), "step", "tile", "mine")
    )
    theirs = tiles.select("high", "low", F.col("tile").alias("other"), F.col("prints").alias("theirs"))
    pairs = mine.join(theirs, ["high", "low"]).where(
        (F.col("step.h") != 0) | (F.col("step.l") != 0) | (F.col("tile") <= F.col("other"))
    )
    return (
        pairs.repartition("high", "low", "step", "tile", "other")
        .select("mine", "theirs")
        .mapInPandas(_near(radius), "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without
    words share fingerprint 0 and are linked like others. Other columns are
    ignored, repeated rows give repeated results, and a row without ``doc_id`` is
    grouped but never names a group, unless the group has no other.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_fingerprints(groups.select("fingerprint"), radius))
    rooted = groups.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "rooted")
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
