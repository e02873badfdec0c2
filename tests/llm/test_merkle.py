"""The dataset manifest against a plain construction of the same trees."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from ringtide.llm import merkle

from .data import odd_rows


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of nodes, and each node's path to it, level by level."""
    paths = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, owners = [], []
        for start in range(0, len(digests), 3):
            run = digests[start : start + 3]
            for at in range(len(run)):
                for leaf in below[start + at]:
                    paths[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha(*run))
            owners.append(list(itertools.chain(*below[start : start + 3])))
        digests, below = above, owners
    return digests[0], paths


@pytest.fixture
def short_spans(monkeypatch):
    """Two levels per shuffle, so that small trees need several."""
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "SPAN", 9)


def test_proofs_equal_a_plain_construction(spark, short_spans):
    at_random = random.Random(3)
    rows = [(i, at_random.choice(["big", "big", "big", "é", "a", None]), f"text {i}") for i in range(150)]
    rows += [(500, "alone", "x"), (7, "big", "text 7"), (7, "big", "text 7"), (None, "big", "unnamed"), (None, "a", None)]
    rows += [(1000 + i, "odd", text) for i, (_, text) in enumerate(odd_rows())]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    table = table.withColumn("digest", merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = merkle.prove_dataset(table, "source", ["doc_id"]).withColumn("folded", merkle.fold(F.col("digest"), F.col("path")))

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def rank(value):
        return (value is not None, value if isinstance(value, int) else (value or "").encode())

    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((rank(doc_id) if doc_id is not None else (False, 0), sha(*map(field, (doc_id, source, text)))))
    expected, subroots, inner = [], [], []
    for source in sorted(groups, key=rank):
        leaves = [digest for _, digest in sorted(groups[source])]
        subroot, paths = grow(leaves)
        subroots.append(subroot)
        inner.append((leaves, paths))
    root, outer = grow(subroots)
    for subroot, (leaves, paths), way in zip(subroots, inner, outer):
        expected += [(leaf, subroot, root, path + way, root) for leaf, path in zip(leaves, paths)]
    got = [(r.digest, r.subroot, r.root, [tuple(s) for s in r.path], r.folded) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_a_few_requests_get_the_same_paths(spark, short_spans):
    rows = spark.range(40).select(F.lit("one").alias("source"), F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    manifest = merkle.build(merkle.ranked(rows, "source", ["doc_id"]).checkpoint())
    asked = merkle.prove(manifest, manifest.leaves.where("doc_id in (0, 17, 39)"))
    every = merkle.prove(manifest)
    assert sorted(asked.collect()) == sorted(every.where("doc_id in (0, 17, 39)").collect())
    assert asked.count() == 3


def test_changed_rows_do_not_verify_and_empty_tables_have_no_proofs(spark):
    rows = spark.createDataFrame([(1, "a", "x\ny"), (2, "a", "z")], "doc_id bigint, source string, text string")
    rows = rows.withColumn("digest", merkle.row_digest(F.col("text")))
    proofs = merkle.prove_dataset(rows, "source", ["doc_id"])
    folded = proofs.select("doc_id", "root", merkle.fold(merkle.row_digest(F.replace("text", F.lit("\n"), F.lit(""))), F.col("path")).alias("f"))
    assert {r.doc_id: r.f == r.root for r in folded.collect()} == {1: False, 2: True}
    assert merkle.prove_dataset(rows.where("doc_id > 9"), "source", ["doc_id"]).collect() == []
