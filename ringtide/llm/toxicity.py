"""Toxic documents and the sentences that make them so, learned from document labels.

Labels exist for documents only, so a document counts as a bag of sentences that
is toxic if at least one of them is (multiple-instance learning). Each sentence
gets a logistic score from the words in it, and the scores are combined by
noisy-or: ``1 - (1 - p1)(1 - p2)...``. Training maximises the likelihood of the
document labels; the sentence scores then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import stored

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEM = 5  # letters of a longer word that also count by themselves, as inflected forms share them


def telling_parts(text: str) -> set[str]:
    """The words of a text in lower case, and the stems of longer ones, marked by ``*``."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the words and stems that tell toxic sentences from others; all else counts as 0."""

    weights: dict[str, float]
    bias: float

    def sentence_scores(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, score)`` of the sentences that hold a word with a weight."""
        known = self.weights.keys()
        scores = []
        for found in SENTENCE.finditer(text):
            words = known & telling_parts(found[0])
            if words:
                # A fixed order keeps the sum the same in every process.
                z = self.bias + sum(self.weights[w] for w in sorted(words))
                scores.append((found.start(), found.end(), 1 / (1 + np.exp(-z))))
        return scores

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The noisy-or of a text's sentences, and the sentences scored."""
        scores = self.sentence_scores(text or "")
        return 1 - float(np.prod([1 - s for _, _, s in scores])), scores


def fit(bags: list[list[list[int]]], labels: list[int], n_words: int, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Word weights and bias of the sentence score that make the document labels likeliest.

    A bag is a document's sentences as lists of word numbers; sentences without
    any known word are left out and score 0. The likelihood of the noisy-or is
    climbed along its gradient, with a step per weight that shrinks as it moves.
    """
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    sentences = [sentence for bag in bags for sentence in bag]
    sentence_of = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    word_of = np.array([word for s in sentences for word in s], dtype=np.int64)
    toxic = np.array(labels)[owner] == 1
    weights, bias = np.zeros(n_words), -2.0
    memory = np.full(n_words + 1, 1e-8)
    for _ in range(steps):
        z = np.clip(bias + np.bincount(sentence_of, weights[word_of], len(sentences)), -30, 30)
        p = np.minimum(1 / (1 + np.exp(-z)), 1 - 1e-12)
        clean = np.exp(np.bincount(owner, np.log1p(-p), len(bags)))[owner]
        pull = np.where(toxic, p * clean / np.maximum(1 - clean, 1e-9), -p)
        slope = np.append(np.bincount(word_of, pull[sentence_of], n_words) - penalty * len(bags) * weights, pull.sum())
        memory += slope**2
        step = 0.5 * slope / np.sqrt(memory)
        weights, bias = weights + step[:-1], bias + step[-1]
    return weights, float(bias)


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch and word, the documents that hold it and how many of these are toxic."""
    for frame in frames:
        seen: Counter[str] = Counter()
        toxic: Counter[str] = Counter()
        for text, label in zip(frame["text"], frame["toxic"]):
            words = telling_parts(text)
            seen.update(words)
            if label:
                toxic.update(words)
        yield pd.DataFrame({"word": seen.keys(), "n": seen.values(), "n_toxic": [toxic[w] for w in seen]})


def train(
    documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_words: int = 20_000, least_z: float = 6.0
) -> ToxicityModel:
    """Fit a model to at most ``most_rows`` labelled documents.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``;
    only the texts and labels are learned from. Rows are taken in the order of a
    hash of ``doc_id``, so the choice is random but repeatable. Labels other than
    0 and 1, and null texts, are left out; of several labels the highest counts.
    The model knows at most ``most_words`` words: those whose share of toxic
    documents lies ``least_z`` standard deviations or more from the average.
    Without both labels there is nothing to learn, and every text scores 0.
    """
    labelled = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(documents.select("doc_id", "text").where(F.col("text").isNotNull()), "doc_id")
        .select("text", "toxic", F.xxhash64("doc_id").alias("at_random"))
    )
    last = labelled.select("at_random").orderBy("at_random").limit(most_rows).agg(F.max("at_random")).first()[0]
    if last is None:
        return ToxicityModel({}, 0.0)
    sample = stored(labelled.where(F.col("at_random") <= last), "labelled")
    rows, share = sample.agg(F.count(F.lit(1)), F.avg("toxic")).first()
    if share in (0.0, 1.0):
        return ToxicityModel({}, 0.0)
    z = F.abs(F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = (
        sample.select("text", "toxic")
        .mapInPandas(_count_words, "word string, n long, n_toxic long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where((F.col("n") >= 5) & (z >= least_z))
        .orderBy(z.desc(), "word")
        .limit(most_words)
    )
    index = {row["word"]: i for i, row in enumerate(telling.select("word").collect())}

    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bags = [
                [known for s in SENTENCE.findall(text) if (known := sorted(index[w] for w in telling_parts(s) if w in index))]
                for text in frame["text"]
            ]
            yield pd.DataFrame({"at_random": frame["at_random"], "toxic": frame["toxic"], "bag": bags})

    bags = sample.mapInPandas(numbered, "at_random long, toxic int, bag array<array<int>>").where(F.size("bag") > 0)
    found = bags.orderBy("at_random").collect()
    if not found:
        return ToxicityModel({}, 0.0)
    weights, bias = fit([r["bag"] for r in found], [r["toxic"] for r in found], len(index))
    return ToxicityModel({w: float(weights[i]) for w, i in index.items()}, bias)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``sentences`` (``start``, ``end``, ``score`` of those at 0.1 or more).

    One row per input row. Null and empty texts, and texts without any telling
    word, score 0. Offsets count code points.
    """

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            results = [model.score(text) for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "score": [score for score, _ in results],
                    "sentences": [[{"start": s, "end": e, "score": float(p)} for s, e, p in found if p >= 0.1] for _, found in results],
                }
            )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        scored, "doc_id bigint, score double, sentences array<struct<start:int,end:int,score:double>>"
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` without the rows that score ``threshold`` or more; all columns are kept."""
    columns = documents.columns

    # The verdict is computed beside the row, so rows need no key and no join.
    verdict = F.pandas_udf(lambda texts: pd.Series([model.score(t)[0] < threshold for t in texts]), "boolean")
    return documents.where(verdict("text")).select(*[F.col(f"`{c}`") for c in columns])
