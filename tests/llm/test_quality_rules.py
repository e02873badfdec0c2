"""Text measures against plain counting, and the guarantee of certified cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtide.llm import quality_rules

from .data import documents, odd_rows, sentence


def plain_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {at + step for at, w in enumerate(windows) if w in often for step in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
    }


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text("ab \n\t#É ", max_size=60), max_size=6))
def test_measures_equal_plain_counts(texts):
    found = quality_rules.measure(pa.array(texts, pa.string()))
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"):
        assert found[name].tolist() == [plain_measures(t)[name] for t in texts]


@pytest.mark.parametrize("rejected, total, limit", [(0, 90, 0.05), (3, 200, 0.05), (17, 400, 0.02), (5, 5, 0.5)])
def test_binomial_tail(rejected, total, limit):
    exact = sum(math.comb(total, i) * limit**i * (1 - limit) ** (total - i) for i in range(rejected + 1))
    assert quality_rules.chance_of_fewer(rejected, total, limit) == pytest.approx(exact)


def judged(spark, rows: list[tuple], labels: list[tuple]) -> dict:
    """Made-up documents of one stratum with labels, judged; whether each passed, by ``doc_id``."""
    measured = quality_rules.measure_documents(documents(spark, rows))
    result = quality_rules.judge(measured, spark.createDataFrame(labels, "doc_id bigint, quality int"), "tile")
    assert result.columns == [*measured.columns, "passed"]
    return [(r.doc_id, r.passed) for r in result.collect()]


def test_poor_documents_fail_and_good_ones_pass(spark):
    at_random = random.Random(5)
    poor = {i for i in range(900) if at_random.random() < 0.2}
    rows = [(i, sentence(i).replace(" ", "*** ") if i in poor else sentence(i)) for i in range(900)]
    # Only the first 600 have labels.
    found = judged(spark, rows + odd_rows(), [(i, int(i not in poor)) for i in range(600)])
    assert len(found) == 909
    unseen = {i: passed for i, passed in found if i is not None and 600 <= i < 900}
    assert all(passed != (i in poor) for i, passed in unseen.items())


def test_nothing_is_rejected_without_enough_good_labels(spark):
    rows = [(i, sentence(i) + " ***" * (i % 2) * 30) for i in range(60)]
    labels = [(i, 1 - i % 2) for i in range(60)]
    assert all(passed for _, passed in judged(spark, rows, labels))
    assert all(passed for _, passed in judged(spark, rows, []))
    assert judged(spark, [], labels) == []
