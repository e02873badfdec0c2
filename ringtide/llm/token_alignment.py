"""Align the tokens of two tokenizers by the bytes they cover.

Both tokenizers cut the same text, so their tokens can be merged like two sorted
lists. All texts of a block are merged in lockstep: one state vector holds a pointer
into the tokens of A and one into those of B for every text. In each step every pair
of pointers is a link, since the two tokens overlap. The pointer whose token ends
first moves on; where both end together, the text is cut and both move. Finished
texts leave the vector. Long texts enter it as several stretches, each of which
begins with a word, where both tokenizers start a token.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ringtide.llm.common import stored, text_slices
from ringtide.llm.ngram_lm import squeeze, unsqueeze
from ringtide.llm.packing import load_encoding

STRETCH = 256  # words after which a long text gets a further pair of pointers
# Here a blank doesn't begin a token of its own, so the text can't be cut into words.
SPACING = r"^ |  | $|[\s\x0b\x1c-\x1f\x{85}\p{Z}] [\s\x0b\x1c-\x1f\x{85}\p{Z}]"


class TokenizerPair:
    """Tokenizer A, a byte-level BPE given by its ranks, and tokenizer B, a SentencePiece model."""

    def __init__(self, ranks: str, model: str) -> None:
        self.a = load_encoding(ranks)
        self.b = SentencePieceProcessor(model_file=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids of each word with a blank before it, by A and by B, and whether B keeps all its bytes (A always does)."""
        of_a = [self.a.encode_ordinary(" " + word) for word in words]
        of_b = self.b.encode(words, num_threads=1)
        kept = [b"".join([self.b_bytes[i] for i in ids]) == b" " + word.encode() for word, ids in zip(words, of_b)]
        return of_a, of_b, np.array(kept, bool)


def laid_out(ids: list[list[int]], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words ``codes`` in a row, and how many each word has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    table = np.fromiter((i for word in ids for i in word), np.int64, int(sizes.sum()))
    counts = sizes[codes]
    places = np.repeat((np.cumsum(sizes) - sizes)[codes] - (np.cumsum(counts) - counts), counts)
    return table[places + np.arange(len(places))], counts


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge the stretches that begin at these tokens: links ``(a, b)`` and cuts ``(a, b)``, as token positions.

    The ends are byte offsets; stretches follow one another without gaps, and both
    tokenizers end a token at the end of each.
    """
    a, b, stop = a_starts.copy(), b_starts.copy(), np.append(a_starts[1:], len(a_ends))
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        cuts.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not links:
        return (np.empty(0, np.int64),) * 4
    (link_a, link_b), (cut_a, cut_b) = (map(np.concatenate, zip(*pairs)) for pairs in (links, cuts))
    return link_a, link_b, np.sort(cut_a), np.sort(cut_b)


def group_texts(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, docs: list[slice]) -> list[bytes]:
    """Per text its groups as ``a1,a2|b1;a3|b2,b3``; ``docs`` are the texts' places in the tokens of A and B together."""

    def cells(ids: np.ndarray, cuts: np.ndarray, last: str) -> np.ndarray:
        top = int(ids.max(initial=0)) + 1
        inner, final = (np.array([f"{i}{end}" for i in range(top)], "S8") for end in (",", last))
        found = inner[ids]
        found[cuts] = final[ids[cuts]]
        return found

    def group(size: int, cuts: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(cuts)), np.diff(cuts, prepend=-1))[:size]

    row = np.empty(len(a) + len(b), "S8")
    row[np.arange(len(a)) + np.append(0, cut_b + 1)[group(len(a), cut_a)]] = cells(a, cut_a, "|")
    row[np.arange(len(b)) + (cut_a + 1)[group(len(b), cut_b)]] = cells(b, cut_b, ";")
    return [row[doc].tobytes().translate(None, b"\0")[:-1] for doc in docs]


def align_texts(pair: TokenizerPair, texts: pa.Array) -> dict[str, np.ndarray | list[bytes]]:
    """Align a block of texts.

    Returns per text ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_pairs`` and
    ``groups``; per text and distinct pair of linked ids ``pairs`` and ``times``. A pair
    is ``a * size of B + b``. Texts that are null or empty, or whose bytes B doesn't
    keep, have no tokens.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, SPACING)
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    owner = pc.list_parent_indices(split).to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    uncut = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    codes[np.searchsorted(owner, uncut)] = np.arange(len(uncut)) + len(coded.dictionary)
    of_a, of_b, kept = pair.encode(coded.dictionary.to_pylist() + texts.take(pa.array(uncut)).to_pylist())
    n = len(texts)
    alive = (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0) & (np.bincount(owner, ~kept[codes], n) == 0)
    codes, owner = codes[alive[owner]], owner[alive[owner]]

    (a, a_counts), (b, b_counts) = laid_out(of_a, codes), laid_out(of_b, codes)
    words = np.arange(len(owner)) - np.searchsorted(owner, owner)
    starts = words % STRETCH == 0
    link_a, link_b, cut_a, cut_b = lockstep(
        np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]),
        (np.cumsum(a_counts) - a_counts)[starts], (np.cumsum(b_counts) - b_counts)[starts],
    )
    a_owner = np.repeat(owner, a_counts)
    n_a, n_b = np.bincount(a_owner, minlength=n), np.bincount(owner, b_counts, n).astype(np.int64)
    ends = np.cumsum(n_a + n_b).tolist()
    groups = group_texts(a, b, cut_a, cut_b, [slice(x, y) for x, y in zip([0, *ends], ends)])

    width = len(pair.b_sizes)
    span = pair.a.n_vocab * width
    linked, times = np.unique(a_owner[link_a] * span + a[link_a] * width + b[link_b], return_counts=True)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(a_owner[cut_a], minlength=n),
        "n_links": np.bincount(a_owner[link_a], minlength=n), "n_pairs": np.bincount(linked // span, minlength=n),
        "groups": groups, "pairs": linked % span, "times": times,
    }


PER_TEXT = ("n_a", "n_b", "n_groups", "n_links", "n_pairs")


def align_documents(documents: DataFrame, ranks: str, model: str, digest: bool = False) -> DataFrame:
    """Aligned tokens of every document, and how common its links are in the corpus.

    ``documents`` needs ``doc_id`` and ``text``; ``ranks`` and ``model`` are the files of
    tokenizers A and B (see ``TokenizerPair``), which are sent to the executors. A blank
    is put before each text. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups``, all 0 and empty for texts that
    are null or empty or that contain U+2581, which B reads as a blank.

    Tokens are linked if they share a byte. The count of two ids is the number of
    documents that link them; ``count_sum`` adds it up over a document's links, and
    ``n_best`` counts the links with the highest count of their A id. ``groups`` lists
    the ids between cuts as ``a1,a2|b1;a3|b2,b3``. It is several times as long as
    the text, so ``digest`` replaces it by its SHA-256 (hex) before anything is stored.
    Repeated rows count as documents of their own.
    """
    context = documents.sparkSession.sparkContext
    for path in (ranks, model):
        context.addFile(path)
    names = [os.path.basename(path) for path in (ranks, model)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*map(SparkFiles.get, names))
        for batch in batches:
            for part in text_slices(batch):
                found = align_texts(pair, part.column("text"))
                groups = [(hashlib.sha256(g).hexdigest() if g and digest else g.decode()) for g in found["groups"]]
                distinct, place, in_texts = np.unique(found["pairs"], return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "groups": pa.array([groups], pa.list_(pa.string())),
                        **{c: pa.array([found[c].tolist()], pa.list_(pa.int64())) for c in PER_TEXT},
                        "places": [squeeze(np.diff(place, prepend=0).astype(np.int32))],
                        "times": [squeeze(found["times"].astype(np.uint32))],
                        "pairs": [squeeze(np.diff(distinct, prepend=0))],
                        "in_texts": [squeeze(in_texts.astype(np.uint32))],
                    }
                )

    counts = ", ".join(f"{c} array<bigint>" for c in PER_TEXT)
    schema = f"doc_ids array<bigint>, groups array<string>, {counts}, places binary, times binary, pairs binary, in_texts binary"
    cut = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(aligned, schema)
    blocks = stored(cut.select(F.monotonically_increasing_id().alias("block"), "*"), "aligned-blocks")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, in_texts in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "in_texts"))):
                pairs = np.cumsum(unsqueeze(pairs, np.int64))
                yield pa.RecordBatch.from_pydict(
                    {"block": np.full(len(pairs), block), "pair": pairs, "n": unsqueeze(in_texts, np.uint32).astype(np.int64)}
                )

    in_blocks = blocks.select("block", "pairs", "in_texts").mapInArrow(held, "block bigint, pair bigint, n bigint")
    width = SentencePieceProcessor(model_file=model).get_piece_size()
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    totals = in_blocks.groupBy("pair").agg(F.sum("n").alias("count")).select("pair", "count", (F.col("count") == highest).alias("best"))
    answers = in_blocks.select("block", "pair").join(stored(totals, "pair-counts"), "pair")

    def summed(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        answers = answers.sort_by("pair")
        count, best = (answers.column(c).to_numpy().astype(np.int64) for c in ("count", "best"))
        place, times = np.cumsum(unsqueeze(row["places"], np.int32), dtype=np.int64), unsqueeze(row["times"], np.uint32)
        owner = np.repeat(np.arange(len(row["doc_ids"])), row["n_pairs"])

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(row["doc_ids"]), np.int64)
            np.add.at(sums, owner, values[place] * times)
            return sums

        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                **{c: pa.array(row[c], pa.int64()) for c in PER_TEXT[:-1]},
                "n_best": per_text(best), "count_sum": per_text(count), "groups": pa.array(row["groups"], pa.string()),
            }
        )

    texts = blocks.select("block", "doc_ids", "groups", *PER_TEXT, "places", "times")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        summed,
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string",
    )
