"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: a shorter string, chosen by the
smallest hash around it, and so chosen alike in all copies. Texts are compared only
around anchors that occur twice or more. There, a collection suffix order is built
column by column: each round inserts one symbol per text in front of the suffixes
sorted so far, and updates their order (a positional Burrows-Wheeler transform) and
the common prefixes of neighbours. A start whose suffix shares ``length`` bytes with a
neighbour begins a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import stored, whole_groups

BASE = 0x9E3779B97F4A7C15
TILE = 8192  # segments of an anchor that are sorted together, about; 600 symbols of 2 bytes each
DOCUMENT = ["doc_id", "text_hash"]
NO_ID = -(1 << 63)  # stands for a missing doc_id in joins


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Hashes:
    """Hashes of any part of a text in constant time, from a running polynomial."""

    def __init__(self, text: bytes) -> None:
        n = 1 << max(16, (len(text) + 1).bit_length())
        self.inverse = _powers(pow(BASE, -1, 1 << 64), n)
        terms = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(BASE, n)[: len(text)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, lowest: bool) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbouring values."""
    pick, span = (np.minimum if lowest else np.maximum), 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors, and a hash of what surrounds each."""
    size = length // 2
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = Hashes(text)
    at = np.arange(len(text) - size + 1)
    values = hashes.parts(at, at + size)
    width = length - size + 1
    lowest = _sliding(values, width, lowest=True)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(padded, width, lowest=False) == values)
    before, after = np.minimum(chosen, size), np.minimum(len(text) - chosen, length)
    around = hashes.parts(chosen - before, chosen + after) ^ (before * 1024 + after).astype(np.uint64)
    return chosen, values[chosen], around


def repeated_starts(groups: np.ndarray, segments: np.ndarray, length: int) -> np.ndarray:
    """Which starts begin a string of ``length`` symbols that another segment has in the same place.

    ``segments`` is a matrix with a segment per row; only rows with equal ``groups``
    are compared. Returns a boolean matrix with a column per possible start.
    """
    rows, columns = segments.shape
    order = np.argsort(groups, kind="stable")
    common = np.zeros(rows + 1, np.int32)  # prefix shared with the suffix sorted before
    found = np.zeros((rows, columns - length + 1), bool)
    for column in range(columns - 1, -1, -1):
        key = groups[order] * 512 + segments[order, column]
        moved = np.argsort(key, kind="stable")
        first, second = moved[:-1], moved[1:]
        alike = np.flatnonzero(key[first] == key[second])
        longer = np.zeros(rows + 1, np.int32)
        if len(alike):
            spans = np.column_stack([first[alike] + 1, second[alike] + 1]).ravel()
            longer[alike + 1] = np.minimum.reduceat(common, spans)[::2] + 1
        order, common = order[moved], longer
        if column < found.shape[1]:
            enough = common >= length
            found[order, column] = enough[:-1] | enough[1:]
    return found


def _sort_segments(length: int):
    keys = ["anchor", "low_tile", "high_tile"]

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            size = length // 2
            segments = np.full((len(frame), size + length), 256, np.int16)
            for row, (data, before) in enumerate(zip(frame["bytes"], frame["before"])):
                segments[row, size - before : size - before + len(data)] = np.frombuffer(data, np.uint8)
            groups = frame.groupby(keys, sort=False).ngroup().to_numpy()
            found = repeated_starts(groups, segments, length)
            # Strings that reach beyond the text are no strings of it.
            within = (np.lib.stride_tricks.sliding_window_view(segments == 256, length, axis=1)).any(axis=2)
            edges = np.diff(np.pad(found & ~within, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1] - 1
            if len(row):
                yield pd.DataFrame(
                    {
                        "anchor": frame["anchor"].to_numpy()[row], "around": frame["around"].to_numpy()[row],
                        "first": first - size, "last": last - size,
                    }
                )

    return sort


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges to remove: ``doc_id``, ``text_hash`` and ``spans`` (``start``, ``end``), which may overlap."""
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.encode("text", "UTF-8").alias("bytes"),
    ).where(F.length("bytes") >= length)
    size = length // 2

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.as_py(), length) for text in batch.column("bytes")]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            places, values, around = (np.concatenate(column) for column in zip(*found)) if found else ([], [], [])
            n_bytes = np.array([len(text.as_py()) for text in batch.column("bytes")], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(row), batch.column("text_hash").take(row), pa.array(n_bytes).take(row),
                    pa.array(places, pa.int64()), pa.array(values.view(np.int64)), pa.array(around.view(np.int64)),
                ],
                [*DOCUMENT, "n_bytes", "place", "anchor", "around"],
            )

    places = stored(
        texts.mapInArrow(anchored, "doc_id bigint, text_hash bigint, n_bytes bigint, place bigint, anchor bigint, around bigint"),
        "anchors",
    )
    twice = stored(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    repeated = stored(places.join(twice, "anchor"), "anchor-places")
    surroundings = stored(
        repeated.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*DOCUMENT, "place")).alias("at")),
        "surroundings",
    )
    # Equal surroundings are repeated throughout. Only different ones have to be sorted.
    tiles = stored(
        surroundings.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("anchor", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")),
        "anchor-tiles",
    )
    wanted = (
        surroundings.join(tiles, "anchor")
        .select("at.doc_id", "at.text_hash", F.struct("anchor", "around", "tiles", "at.place").alias("want"))
        .groupBy(*DOCUMENT)
        .agg(F.collect_list("want").alias("wants"))
    )
    before = F.least("want.place", F.lit(size)).cast("int")
    segments = (
        texts.dropDuplicates(DOCUMENT)
        .join(wanted, DOCUMENT)
        .select("bytes", F.explode("wants").alias("want"))
        .select(
            "want.anchor", "want.around", "want.tiles", before.alias("before"),
            F.substring("bytes", (F.col("want.place") - before + 1).cast("int"), before + length).alias("bytes"),
        )
        .withColumn("tile", F.pmod("around", "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low_tile", F.least("tile", "other"))
        .withColumn("high_tile", F.greatest("tile", "other"))
    )
    keys = ["anchor", "low_tile", "high_tile"]
    partly = stored(
        segments.select(*keys, "around", "before", "bytes")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(_sort_segments(length), "anchor bigint, around bigint, first int, last int")
        .distinct(),
        "repeated-starts",
    )
    whole = surroundings.where("n > 1").select("anchor", "around", F.lit(-size).alias("first"), F.lit(0).alias("last"))
    starts = stored(whole.unionByName(partly), "starts")
    first = F.greatest(F.col("place") + F.col("first"), F.lit(0))
    last = F.least(F.col("place") + F.col("last"), F.col("n_bytes") - length)
    return (
        repeated.join(starts, ["anchor", "around"])
        .select(*DOCUMENT, first.alias("start"), (last + length).alias("end"))
        .where(F.col("end") - F.col("start") >= length)
        .groupBy(*DOCUMENT)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )


def drop_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` of every row.

    ``documents`` needs ``doc_id`` and ``text``. Each byte is removed that a string of
    ``length`` bytes covers which also starts anywhere else, in this text or another;
    matches never cross texts. Null texts count as empty, and repeated rows as
    copies of each other.
    """
    spans = repeated_spans(documents, length).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "spans"
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"),
        F.xxhash64("text").alias("text_hash"),
    )
    joined = texts.join(spans, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept, runs = [], []
            for text, found in zip(frame["bytes"], frame["spans"]):
                parts, at, n = [], 0, 0
                end = -1
                for start, stop in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
                    if start > end:
                        parts.append(text[at:start])
                        n += 1
                    end = at = max(end, stop)
                kept.append(b"".join([*parts, text[at:]]))
                runs.append(n)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["bytes"].map(len), "kept": kept, "n_spans": runs})

    return joined.select("doc_id", "bytes", "spans").mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, kept binary, n_spans bigint"
    ).withColumn("n_removed", F.col("n_bytes") - F.length("kept"))
