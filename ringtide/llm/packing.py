"""Pack tokenised documents into training sequences of a fixed length.

A sequence's cost is estimated as its tokens plus, for attention, the square of
each document in it. Documents are placed in descending order of length, each
into the cheapest sequence that still has room. Every batch of rows is packed by
itself inside the task that tokenised it, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 0
BATCH_BYTES = 4 << 20  # of text packed at a time; a worker takes about 25 times as much
# A blank between other white space belongs to a longer token, so it can't be cut there.
RUN_OF_BLANKS = r"(^|[\s\x0b\x1c-\x1f\x{85}\p{Z}]) ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)|<\|endoftext\|>"


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_texts(encoding: tiktoken.Encoding, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text ends in it.

    A blank always starts a new token unless white space surrounds it, so texts
    are cut before blanks and each distinct piece is encoded once per call. Texts
    with longer runs of white space or the end-of-text marker are encoded whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, RUN_OF_BLANKS)
    pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
    coded = pieces.flatten().dictionary_encode()
    ids = [encoding.encode_ordinary(" " + piece) for piece in coded.dictionary.to_pylist()]
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # A text's first piece has no blank before it.
    codes[starts] = np.arange(len(texts)) + len(ids)
    firsts = pieces.flatten().take(pa.array(starts)).to_pylist()
    for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        firsts[row] = None
    ids += [
        encoding.encode_ordinary(first) if first is not None else encoding.encode(texts[row].as_py(), allowed_special="all")
        for row, first in enumerate(firsts)
    ]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    table = np.fromiter((i for piece in ids for i in piece), np.uint32, int(sizes.sum()))
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    places = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
    places += np.arange(len(places))
    return table[places], ends[np.append(starts[1:], len(codes)) - 1]


def pack_lengths(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: ``(document, start, length, sequence, offset)`` per piece.

    Documents are first cut into full sequences and a rest. The rests get as many
    sequences as they fill exactly; the remainder of the division becomes shorter
    sequences whose lengths are powers of two, which need no padding. A rest that
    no sequence can hold whole is cut to fill the gaps that are left.
    """
    placed, rests, count = [], [], 0
    for document, length in enumerate(lengths.tolist()):
        full = length // capacity * capacity
        for start in range(0, full, capacity):
            placed.append((document, start, capacity, count, 0))
            count += 1
        if length > full:
            rests.append((length - full, document, full))
    total = sum(rest[0] for rest in rests)
    rooms = [capacity] * (total // capacity) + [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1]
    used = [0] * len(rooms)
    # Sequences by the room they have left, the cheapest first.
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    cheapest = np.full(capacity + 1, np.inf)
    for i, room in enumerate(rooms):
        by_room[room].append((0.0, i))
        cheapest[room] = 0.0
    uncut = []
    for length, document, start in sorted(rests, reverse=True):
        room = length + int(np.argmin(cheapest[length:]))
        if not by_room[room]:
            uncut.append((length, document, start))
            continue
        cost, i = heapq.heappop(by_room[room])
        cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
        placed.append((document, start, length, count + i, used[i]))
        used[i] += length
        cost += length + quadratic * length * length
        heapq.heappush(by_room[room - length], (cost, i))
        cheapest[room - length] = by_room[room - length][0][0]
    gaps = sorted((i for i in range(len(rooms)) if used[i] < rooms[i]), key=lambda i: used[i] - rooms[i], reverse=True)
    for length, document, start in uncut:
        while length:
            i = gaps[-1]
            part = min(length, rooms[i] - used[i])
            placed.append((document, start, part, count + i, used[i]))
            used[i] += part
            start, length = start + part, length - part
            if used[i] == rooms[i]:
                gaps.pop()
    return placed


def pack_documents(documents: DataFrame, ranks: str, capacity: int = 1024, quadratic: float = 1 / 1024) -> DataFrame:
    """One row per piece of a document, saying where it lies.

    ``documents`` needs ``doc_id`` and ``text``; ``ranks`` names the tokenizer's
    rank file, which is sent to the executors. Each document's ids are followed
    by id 0. Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Sequences hold ``capacity`` ids, a power of two; the last few of each batch
    are shorter powers of two. Null and empty texts are a single id 0, and
    repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(first, last - first)
                if not part.num_rows:
                    continue
                ids, ends = encode_texts(encoding, part.column("text"))
                ids = np.insert(ids, ends, END_ID).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                lengths = np.diff(ends, prepend=0)
                begins = (ends - lengths).tolist()
                pieces = pack_lengths(lengths, capacity, quadratic)
                checks = [zlib.crc32(ids[begins[d] + s : begins[d] + s + n]) for d, s, n, _, _ in pieces]
                document, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(document)),
                        pa.array(start), pa.array(length), pa.array(np.array(checks, np.int64)),
                        pa.array(lengths[document]), pa.array(sequence + next_id), pa.array(offset),
                    ],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )
                next_id += int(sequence.max()) + 1

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        packed,
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
