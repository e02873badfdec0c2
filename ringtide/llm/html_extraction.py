"""Extract the main text of web pages with gradient-boosted trees over their elements.

Each element is described by its text density, links, depth, siblings, tag and
attribute names. The trees say how likely it holds main text, and the likeliest
choice is taken in which no element is kept below a dropped one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.llm.common import stored
from ringtide.llm.page_layouts import Writer
from ringtide.llm.page_nodes import choose, describe, parse, text_of


@dataclass(frozen=True)
class Trees:
    """A boosted ensemble as arrays, so that tasks can score elements without Spark ML."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(rows), 1))
        while (self.feature[at] >= 0).any():
            feature = self.feature[at]
            right = np.take_along_axis(rows, np.maximum(feature, 0), axis=1) > self.threshold[at]
            at = np.where(feature >= 0, self.children[at, right.astype(np.int64)], at)
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def _as_arrays(model) -> Trees:
    feature, threshold, children, value, roots = [], [], [], [], []

    def add(node, weight: float) -> int:
        i = len(feature)
        inner = node.subtreeDepth() > 0
        feature.append(node.split().featureIndex() if inner else -1)
        threshold.append(node.split().threshold() if inner else 0.0)
        value.append(0.0 if inner else weight * node.prediction())
        children.append((i, i))
        if inner:
            children[i] = (add(node.leftChild(), weight), add(node.rightChild(), weight))
        return i

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._java_obj.rootNode(), weight))
    return Trees(*map(np.array, (feature, threshold, children, value, roots)))


def _labelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows, labels = [], []
        for seed in frame["id"]:
            page = parse(Writer(int(seed)).page())
            main = np.zeros(len(page.tags))
            for element, _, text in page.runs:
                if Writer.MAIN in text:
                    while element >= 0:
                        main[element] = 1
                        element = page.parents[element]
            rows.extend(describe(page).tolist())
            labels.extend(main)
        yield pd.DataFrame({"row": rows, "label": labels})


def train(spark: SparkSession, pages: int = 1500, trees: int = 20, depth: int = 5) -> Trees:
    """Fit the ensemble to ``pages`` made-up pages, which are the same in every run."""
    examples = spark.range(pages).mapInPandas(_labelled, "row array<double>, label double")
    examples = stored(examples.select(array_to_vector("row").alias("features"), "label"), "page-elements")
    return _as_arrays(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(examples))


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row.

    ``pages`` needs these two columns and ``html``; others are ignored. Blocks are
    separated by a line feed, white space within them is a single space, and
    character references are decoded. Null, empty and textless pages give an
    empty text; repeated rows give repeated results.
    """

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts: list[str] = []
            for start in range(0, len(frame), 500):
                parsed = [parse(html or "") for html in frame["html"].iloc[start : start + 500]]
                likely = trees.probability(np.concatenate([describe(page) for page in parsed]))
                ends = np.cumsum([len(page.tags) for page in parsed])
                texts += [text_of(p, choose(p, likely[end - len(p.tags) : end])) for p, end in zip(parsed, ends)]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInPandas(
        extracted, "page_id bigint, url string, text string"
    )
