"""Near-duplicate documents and vectors, repeated lines and repeated strings, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ringtide.llm.components import connected_components, spanning_links
from ringtide.llm.embedding_dedup import near_duplicate_vectors
from ringtide.llm.line_dedup import drop_repeated_lines
from ringtide.llm.simhash import fingerprint, near_duplicates
from ringtide.llm.substring_dedup import drop_repeated_strings
from tests.llm.data import documents, odd_rows, sentence


def reachable(alike: np.ndarray) -> list[int]:
    """The smallest index that each index reaches over a symmetric matrix of links."""
    lowest = np.arange(len(alike))
    for _ in lowest:
        lowest = np.array([min(lowest[row].min(), low) for row, low in zip(alike, lowest)])
    return lowest.tolist()


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(201, 202), (202, 203), (203, 201)] + [(7, 7), (300, 300)]
    df = spark.createDataFrame(links, "a bigint, b bigint")
    got = dict(map(tuple, connected_components(df).collect()))
    assert got == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100), 201: 201, 202: 201, 203: 201}
    assert connected_components(df.limit(0)).count() == 0


def test_spanning_links_keep_what_is_connected():
    nodes, roots = spanning_links(6, np.array([0, 1, 4]), np.array([1, 2, 5]))
    assert sorted(zip(nodes.tolist(), roots.tolist())) == [(1, 0), (2, 0), (5, 4)]


def test_simhash_groups_equal_all_pairs(spark):
    base = [(i, " ".join(sentence(10 * i + k, 40) for k in range(10))) for i in range(20)]
    near = [(100 + i, text + " tail") for i, text in base[:10]]
    rows = base + near + odd_rows()
    got = near_duplicates(documents(spark, rows)).collect()
    prints = np.array([fingerprint((text or "").encode()) for _, text in rows], np.uint64)
    lowest = reachable(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    names = {}
    for root, (doc, _) in zip(lowest, rows):
        names[root] = min((x for x in (names.get(root), doc) if x is not None), default=None)
    want = Counter((doc, f"{p:016x}", names[root]) for (doc, _), p, root in zip(rows, prints.tolist(), lowest))
    assert Counter(map(tuple, got)) == want
    assert near_duplicates(documents(spark, [])).count() == 0


def test_vectors_equal_all_cosines(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 16))
    vectors = [list(map(float, c + 0.1 * draw.standard_normal(16))) for c in centres for _ in range(10)]
    vectors += [vectors[0]] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    lowest = reachable(alike)
    want = {i: (int(alike[i].sum()) - 1, lowest[i], lowest[i] == i) for i in range(len(vectors))}
    want |= {len(vectors) + i: (0, len(vectors) + i, True) for i in range(len(odd))}
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<double>, tile int")
    # Tiles of 8 vectors make even small buckets meet in parts.
    for tile in (8, 1024):
        assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(df, tile=tile).collect()} == want
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_repeated_runs_of_lines_go_and_the_first_stays(spark):
    shared = [sentence(i, 20) for i in range(4)]
    short = sentence(50, 10)
    rows = [
        (1, "\n".join([sentence(60), *shared, sentence(61)])),
        (2, "\n".join([sentence(62), shared[0], "", *shared[1:], sentence(63)])),
        (3, "\n".join([short, sentence(64)])),
        (4, "\n".join([short, sentence(65)])),
        (5, "\n".join([sentence(66, 60), sentence(67), sentence(66, 60)])),
    ]
    df = documents(spark, rows + odd_rows())
    result = drop_repeated_lines(df)
    got = {r.doc_id: (r.text, r.lines_removed) for r in result.collect() if r.doc_id and r.doc_id < 900}
    assert got == {
        1: (rows[0][1], 0),
        2: (f"{sentence(62)}\n{sentence(63)}", 5),
        3: (rows[2][1], 0),
        4: (rows[3][1], 0),
        5: (f"{sentence(66, 60)}\n{sentence(67)}", 1),
    }
    others = Counter((r.doc_id, r.text) for r in result.collect() if not r.doc_id or r.doc_id >= 900)
    assert others == Counter(odd_rows()) and result.columns == [*df.columns, "lines_removed"]


def test_repeated_runs_are_found_behind_lines_that_stand_everywhere(spark):
    # Each line of the passage also stands alone in earlier documents, beside other lines.
    passage = [sentence(70 + i, 15) for i in range(5)]
    rows = [(i, "\n".join([sentence(1000 + i), passage[i % 5], sentence(2000 + i)])) for i in range(100)]
    rows += [(100, "\n".join([sentence(100), *passage])), (101, "\n".join([*passage, sentence(101)]))]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {**{doc: (text, 0) for doc, text in rows}, 101: (sentence(101), 5)}


def test_repeated_strings_equal_a_count_of_all_of_them(spark):
    length, passage = 40, sentence(1, 30)
    rows = [(i, sentence(100 + i, 10) + passage[i % 5 : 90 + i] + sentence(200 + i, 10)) for i in range(30)]
    rows += [(50, passage), (51, "xy" * 60), (52, "short"), *odd_rows()]
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for (doc, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(now > before for before, now in zip(b"\0" + bytes(gone), gone))
        want[doc, len(text), bytes(b for b, g in zip(text, gone) if not g), spans, sum(gone)] += 1
    got = drop_repeated_strings(documents(spark, rows), length).collect()
    assert Counter((r[0], r[1], bytes(r[2]), r[3], r[4]) for r in got) == want


def test_repeated_runs_equal_plain_comparison(spark):
    """Short documents from a few lines, so that many runs repeat, overlap and touch."""
    at_random = random.Random(8)
    lines = [" ".join(f"w{i}" for _ in range(at_random.choice([3, 5, 12]))) for i in range(9)]
    texts = {i: [at_random.choice([*lines, ""]) for _ in range(at_random.randint(0, 14))] for i in range(60)}
    expected = {}
    for doc_id, own in texts.items():
        real = [i for i, line in enumerate(own) if line]
        gone = set()
        for a in range(len(real)):
            for b in range(a + 1, len(real) + 1):
                run = [own[i] for i in real[a:b]]
                if sum(len(line.split()) for line in run) < 20:
                    continue
                for other in range(doc_id + 1):
                    there = [line for line in texts[other] if line]
                    last = a if other == doc_id else len(there)
                    if any(there[at : at + len(run)] == run for at in range(last)):
                        gone |= set(range(real[a], real[b - 1] + 1))
        expected[doc_id] = ("\n".join(line for i, line in enumerate(own) if i not in gone), len(gone))
    rows = documents(spark, [(i, "\n".join(own)) for i, own in texts.items()]).withColumn("_cuts", F.lit(1))
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(rows, 20).collect()}
    assert found == expected
