"""Aligned tokens against comparing every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtide.llm import token_alignment as alignment

from .data import documents, odd_rows, sentence

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenizerPair(*FILES)


def spans(ids: list[int], sizes) -> list[tuple[int, int, int]]:
    ends, at = [], 0
    for i in ids:
        ends.append((i, at, at + int(sizes[i])))
        at = ends[-1][2]
    return ends


def plain(pair, text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Number of tokens, groups and links of one text, each found from the tokens' spans alone."""
    ids = pair.b.encode(text or "")
    if b"".join(pair.b_bytes[i] for i in ids) != b" " + (text or "").encode():
        return 0, 0, "", []
    a, b = spans(pair.a.encode_ordinary(" " + text), pair.a_sizes), spans(ids, pair.b_sizes)
    links = [(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1]
    cuts = [0, *sorted({end for *_, end in a} & {end for *_, end in b})]
    groups = [
        "|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b))
        for low, high in zip(cuts, cuts[1:])
    ]
    return len(a), len(b), ";".join(groups), links


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.none() | st.text("ab \n\t é漢▁\x85,1<|s>", max_size=40), max_size=4))
def test_blocks_equal_plain_comparison(pair, texts):
    found = alignment.align_texts(pair, pa.array(texts, pa.string()))
    expected = [plain(pair, text) for text in texts]
    assert list(zip(found["n_a"], found["n_b"], (g.decode() for g in found["groups"]))) == [e[:3] for e in expected]
    assert found["n_links"].tolist() == [len(e[3]) for e in expected]


def test_long_texts_enter_as_stretches(pair):
    text = sentence(4, 3 * alignment.STRETCH)
    whole = alignment.align_texts(pair, pa.array([text]))
    words = alignment.align_texts(pair, pa.array(text.split(" ")))
    assert whole["groups"][0] == b";".join(words["groups"])


def test_corpus_counts(spark, pair):
    texts = [(i, sentence(i % 7, 12) + " <|endoftext|> ▁"[: 16 * (i % 2)]) for i in range(20)]
    rows = texts + [row for row in odd_rows() if len(row[1] or "") < 1000]
    expected = [(doc_id, *plain(pair, text)) for doc_id, text in rows]
    counts = Counter(link for row in expected for link in set(row[4]))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    found = alignment.align_documents(documents(spark, rows), *FILES).collect()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == Counter(
        (doc_id, n_a, n_b, groups, len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links))
        for doc_id, n_a, n_b, groups, links in expected
    )
    assert alignment.align_documents(documents(spark, []), *FILES).collect() == []
