"""Score documents with an n-gram model mixed by deleted interpolation.

The probability of a token is a mixture of maximum-likelihood estimates, from
single tokens up to n-grams. How much an n-gram estimate weighs depends on how
often its context occurs; the weights are learned by expectation-maximisation on
held-out counts, where each training token is held out from its own estimate.

Counts are kept for every n-gram of the corpus. To look them up without a row per
token, documents are cut into blocks. A block asks for each of its n-grams once,
by a 64-bit hash; requests are spread evenly over buckets by that hash, added up
there, and answered in the order in which they were asked. The answers are stored
once as counts per token, from which the weights and the scores are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import stored

BLOCK_BYTES = 4 << 20  # of text; the arrays of a task that counts or scores grow with it
BUCKET_KEYS = 1 << 20
START, END = 1, 3  # keys of a text's start and end; words have odd keys, n-grams even ones
UNSEEN = -(1 << 20)  # marks an n-gram that was never seen beside its held-out token
PARTS_PER_BIT = 16  # resolution of the likelihood ratios from which the weights are learned


def squeeze(values: np.ndarray) -> bytes:
    """An array's bytes, all first bytes before all second ones, which compresses well for small numbers."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    """The array that ``squeeze`` turned into ``data``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as blocks of coded tokens: each text's start, its words, its end."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(first, last - first)
            if not part.num_rows:
                continue
            # Lower case comes before the cast: Arrow garbles the letters of a slice that was cast first.
            texts = pc.ascii_lower(pc.fill_null(part.column("text"), "")).cast(pa.large_string())
            split = pc.ascii_split_whitespace(texts)
            words = split.flatten()
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            owner = pc.list_parent_indices(split).to_numpy()[real]
            n_words = np.bincount(owner, minlength=len(part))
            coded = words.filter(pa.array(real)).dictionary_encode()
            hashes = [xxhash.xxh64_intdigest(w) | 1 for w in coded.dictionary.cast(pa.large_binary()).to_pylist()]
            keys = np.array([START, END, *hashes], np.uint64)
            ends = np.cumsum(n_words)
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint32) + 2
            tokens = np.insert(codes, np.repeat(ends, 2), np.tile(np.array([1, 0], np.uint32), len(ends)))
            # Each text's end is followed by the next one's start, so the last start moves to the front.
            tokens = np.roll(tokens, 1)
            ids = part.column("doc_id")
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                    "training": pa.array([part.column("training").to_pylist()], pa.list_(pa.bool_())),
                    "n_tokens": pa.array([(n_words + 2).tolist()], pa.list_(pa.int32())),
                    "words": [squeeze(keys)],
                    "tokens": [squeeze(tokens)],
                }
            )


BLOCK_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, n_tokens array<int>, words binary, tokens binary"
)


def ngram_keys(words: np.ndarray, since_start: np.ndarray, order: int) -> list[np.ndarray]:
    """Per length from 1 to ``order``, the key of the n-gram that ends at each token.

    Where a text has too few tokens before, the key of the longest n-gram stands.
    """
    keys = [words]
    for length in range(2, order + 1):
        with np.errstate(over="ignore"):
            mixed = np.roll(keys[-1], 1) * np.uint64(0x9E3779B97F4A7C15) + words
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(29))) & ~np.uint64(1)
        keys.append(np.where(since_start >= length - 1, mixed, keys[-1]))
    return keys


def _since_start(n_tokens: np.ndarray) -> np.ndarray:
    """How many tokens of the same text stand before each token."""
    return np.arange(n_tokens.sum()) - np.repeat(np.cumsum(n_tokens) - n_tokens, n_tokens)


class Block:
    """The n-grams of a block: ``asked`` are their keys, ``places`` tell per length where each token's key is."""

    def __init__(self, row: dict, order: int) -> None:
        words, tokens = unsqueeze(row["words"], np.uint64), unsqueeze(row["tokens"], np.uint32)
        sizes = np.array(row["n_tokens"], np.int64)
        self.training = np.repeat(np.array(row["training"], bool), sizes)
        self.since_start = _since_start(sizes)
        # The words are distinct already, so only longer n-grams are sorted token by token.
        keys, self.places = [words], [tokens]
        for longer in ngram_keys(words[tokens], self.since_start, order)[1:]:
            distinct, place = np.unique(longer, return_inverse=True)
            self.places.append((place + sum(map(len, keys))).astype(np.uint32))
            keys.append(distinct)
        self.asked = np.concatenate(keys)
        by_key = np.argsort(self.asked)
        self.asked = self.asked[by_key]
        rank = np.empty(len(by_key), np.uint32)
        rank[by_key] = np.arange(len(by_key), dtype=np.uint32)
        self.places = [rank[place] for place in self.places]

    def training_counts(self) -> np.ndarray:
        """How often each key asked for occurs in this block's training texts."""
        counts = np.zeros(len(self.asked), np.int64)
        for length, place in enumerate(self.places, start=1):
            counts += np.bincount(place[self.training & (self.since_start >= length - 1)], minlength=len(counts))
        return counts


def _ask(order: int, bits: int):
    """Per block and bucket, the keys asked for (sorted, as differences) and their counts in the block."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = Block(row, order)
                counts = block.training_counts().astype(np.uint32)
                bucket = (block.asked >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int64)
                # Only buckets that hold a key get a row, so there are never more rows than keys.
                used, edges = np.unique(bucket, return_index=True)
                slices = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(bucket)])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": used,
                        "block": np.full(len(used), row["block"]),
                        "keys": [squeeze(np.diff(block.asked[s], prepend=np.uint64(0))) for s in slices],
                        "counts": [squeeze(counts[s]) for s in slices],
                    }
                )

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one bucket: each block gets the totals of its keys, and one row has the number of distinct words."""
    keys = [np.cumsum(unsqueeze(k.as_py(), np.uint64), dtype=np.uint64) for k in asked.column("keys")]
    counts = [unsqueeze(c.as_py(), np.uint32) for c in asked.column("counts")]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    known = int(((totals > 0) & (distinct % np.uint64(2) == 1) & (distinct != START)).sum())
    return pa.table(
        {
            "block": pa.array([*asked.column("block").to_pylist(), None], pa.int64()),
            "bucket": pa.array([*asked.column("bucket").to_pylist(), known], pa.int64()),
            "totals": pa.array([*(squeeze(totals[place[e - len(k) : e]]) for k, e in zip(keys, ends)), None], pa.binary()),
        }
    )


def _count_tokens(order: int):
    """A block's texts, with how often the n-grams that end at each token occur in training."""

    def count(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        totals = np.concatenate([unsqueeze(t.as_py(), np.int64) for t in answers.sort_by("bucket").column("totals")])
        counts = np.concatenate([totals[place] for place in Block(row, order).places])
        return block.select(["doc_ids", "training", "n_tokens"]).append_column(
            "counts", pa.array([pa.compress(squeeze(counts), "zstd", asbytes=True)])
        )

    return count


class CountedBlock:
    """A block's texts as ``_count_tokens`` gives them; ``counts`` has a row per length of n-gram."""

    def __init__(self, row: dict, order: int) -> None:
        self.doc_ids, self.n_tokens = row["doc_ids"], np.array(row["n_tokens"], np.int64)
        self.training = np.repeat(np.array(row["training"], bool), self.n_tokens)
        self.since_start = _since_start(self.n_tokens)
        size = order * len(self.since_start) * np.dtype(np.int64).itemsize
        self.counts = unsqueeze(pa.decompress(row["counts"], size, "zstd"), np.int64).reshape(order, -1)

    def likelihoods(self, size: int, distinct: int, held_out: int) -> Iterator[tuple]:
        """The single-token estimate, then per longer length ``(estimate, context count)``.

        ``held_out`` is 1 to leave each token out of its own counts.
        """
        count = self.counts
        yield np.maximum(count[0] - held_out + 0.5, 0.5) / (size - held_out + 0.5 * (distinct + 1)), count[0]
        for length in range(2, len(count) + 1):
            enough = self.since_start >= length - 1
            context = np.where(enough, np.roll(count[length - 2], 1), 0)
            seen = np.where(enough, count[length - 1], 0)
            yield np.maximum(seen - held_out, 0) / np.maximum(context - held_out, 1), context


def _counted_blocks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[CountedBlock]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield CountedBlock(batch.slice(at, 1).to_pylist()[0], order)


def _mix(weights: list[np.ndarray], single: np.ndarray, longer: list[tuple]) -> np.ndarray:
    """Interpolate from single tokens upwards; a context's weight depends on the power of two of its count."""
    p = single
    for weight, (estimate, context) in zip(weights, longer):
        share = np.where(context > 0, weight[np.log2(np.maximum(context, 1)).astype(np.int64)], 0.0)
        p = share * estimate + (1 - share) * p
    return p


def learn_weights(buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights by expectation-maximisation, one per context-frequency bucket.

    ``ratios`` holds the likelihood of held-out tokens under the longer estimate
    over that under the shorter one, as ``PARTS_PER_BIT`` times its logarithm.
    """
    ratio = np.where(ratios == UNSEEN, 0.0, np.exp2(np.clip(ratios / PARTS_PER_BIT, -500, 500)))
    weights, all_counts = np.full(64, 0.5), np.bincount(buckets, counts, 64)
    for _ in range(rounds):
        share = weights[buckets]
        expected = share * ratio / (share * ratio + 1 - share)
        weights = np.where(all_counts > 0, np.bincount(buckets, counts * expected, 64) / np.maximum(all_counts, 1), 0.0)
        weights = np.clip(weights, 0.0, 1 - 1e-6)
    return weights


def score_documents(documents: DataFrame, training: Column, order: int = 2) -> DataFrame:
    """Log10 probability of every document under a model of the training documents.

    ``documents`` needs ``doc_id`` and ``text``; ``training`` marks the rows whose
    n-grams are counted. A-Z count as lower case, ASCII white space separates
    words, and each text ends with a token of its own. Returns, per input row,
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (tokens in all training texts), ``base_score`` (by single
    tokens alone) and ``score``. Null texts count as empty; repeated rows count
    as often as they occur. Words and n-grams are told apart by 64-bit hashes.
    """
    chosen = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training")
    )
    cut = chosen.mapInArrow(_blocks, BLOCK_SCHEMA).select(F.monotonically_increasing_id().alias("block"), "*")
    blocks = stored(cut, "token-blocks")
    tokens = F.explode(F.arrays_zip("training", "n_tokens")).alias("t")
    # A text's start is not a token that the model predicts.
    sizes = blocks.select(tokens).agg(
        F.sum("t.n_tokens"), F.sum(F.when(F.col("t.training"), F.col("t.n_tokens") - 1))
    ).first()
    bits = max(0, int(np.ceil(np.log2(max(1, order * (sizes[0] or 0) / 2 / BUCKET_KEYS)))))
    size = sizes[1] or 0
    asked = blocks.mapInArrow(_ask(order, bits), "bucket bigint, block bigint, keys binary, counts binary")
    answers = stored(
        asked.groupBy("bucket").applyInArrow(_answer, "block bigint, bucket bigint, totals binary"), "ngram-counts"
    )
    distinct = answers.where("block IS NULL").agg(F.sum("bucket")).first()[0] or 0
    pairs = blocks.groupBy("block").cogroup(answers.where("block IS NOT NULL").groupBy("block"))
    counted = stored(
        pairs.applyInArrow(
            _count_tokens(order), "doc_ids array<bigint>, training array<boolean>, n_tokens array<int>, counts binary"
        ),
        "token-counts",
    )

    def held_out_ratios(weights: list[np.ndarray]):
        def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokens in _counted_blocks(batches, order):
                single, *longer = tokens.likelihoods(size, distinct, held_out=1)
                shorter = _mix(weights, single[0], longer)
                estimate, context = longer[len(weights)]
                use = tokens.training & (tokens.since_start > 0) & (context > 1)
                with np.errstate(divide="ignore"):
                    ratio = PARTS_PER_BIT * np.log2(estimate[use] / shorter[use])
                ratio = np.where(np.isfinite(ratio), np.rint(ratio), UNSEEN).astype(np.int64)
                bucket = np.log2(context[use]).astype(np.int64)
                both, n = np.unique(bucket + 64 * ratio, return_counts=True)
                yield pa.RecordBatch.from_pydict({"bucket": both % 64, "ratio": both // 64, "n": n.astype(np.int64)})

        return ratios

    weights: list[np.ndarray] = []
    while len(weights) < order - 1:
        # As many rows as there are buckets and ratios, whatever the input.
        found = counted.mapInArrow(held_out_ratios(weights), "bucket bigint, ratio bigint, n bigint")
        rows = found.groupBy("bucket", "ratio").agg(F.sum("n").alias("n")).toPandas()
        weights.append(learn_weights(*(rows[c].to_numpy(np.int64) for c in ("bucket", "ratio", "n"))))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _counted_blocks(batches, order):
            single, *longer = tokens.likelihoods(size, distinct, held_out=0)
            predicted = tokens.since_start > 0
            begins = np.flatnonzero(~predicted)

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(np.where(predicted, values, 0), begins)

            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(tokens.doc_ids, pa.int64()),
                    "n_tokens": tokens.n_tokens - 1,
                    "n_known": per_text((single[1] > 0).astype(np.int64)),
                    "train_tokens": np.full(len(begins), size, np.int64),
                    "base_score": per_text(np.log10(single[0])),
                    "score": per_text(np.log10(_mix(weights, single[0], longer))),
                }
            )

    return counted.mapInArrow(
        scores, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
