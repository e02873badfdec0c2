"""Sliding-window counts and Top-N against brute force, and the shape of their plan."""

from __future__ import annotations

import datetime as dt
import json
import re

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringtide.operators.windows import HOUR_MS, sliding_counts, top_n_per_window
from ringtide.plans import trending
from ringtide.plans.lateness import published_and_final

MIN = 60_000


def brute_counts(rows, size_min, slide_min, watermarks=None):
    """rows: (item, t); every window end e (multiple of the slide) with t < e <= t + size."""
    counts = Counter()
    slide, size = slide_min * MIN, size_min * MIN
    for i, (item, t) in enumerate(rows):
        if item is None:
            continue
        first = (t // slide + 1) * slide
        for e in range(first, t + size + 1, slide):
            if watermarks is not None and watermarks[i] is not None and e <= watermarks[i]:
                continue
            counts[(e, item)] += 1
    return counts


def brute_topn(counts, n):
    by_end = {}
    for (e, item), c in counts.items():
        by_end.setdefault(e, []).append((-c, item))
    out = set()
    for e, lst in by_end.items():
        for rank, (neg, item) in enumerate(sorted(lst)[:n], start=1):
            out.add((e, item, -neg, rank))
    return out


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["answer-1", "answer-2", "b", "Answer-3", None, "ａ"]),
        st.integers(min_value=-5 * 3_600_000, max_value=5 * 3_600_000),
        st.one_of(st.none(), st.integers(min_value=-5 * 3_600_000, max_value=5 * 3_600_000)),
    ),
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(rows_strategy, st.sampled_from([(60, 1), (60, 60), (10, 5), (3, 1)]))
def test_sliding_counts_and_topn_match_brute_force(spark, rows, window):
    size, slide = window
    df = spark.createDataFrame(rows, "item string, t bigint, wm bigint")
    counts = sliding_counts(df, F.col("item"), F.col("t"), size * MIN, slide * MIN)
    got = {(r.window_end_ms, r.item_id): r.cnt for r in counts.collect()}
    want = brute_counts([(i, t) for i, t, _ in rows], size, slide)
    assert got == dict(want)
    ranked = {tuple(r) for r in top_n_per_window(counts, 2).collect()}
    assert ranked == brute_topn(want, 2)
    admitted = sliding_counts(df, F.col("item"), F.col("t"), size * MIN, slide * MIN, watermark_ms=F.col("wm"))
    got_admitted = {(r.window_end_ms, r.item_id): r.cnt for r in admitted.collect()}
    assert got_admitted == dict(brute_counts([(i, t) for i, t, _ in rows], size, slide, [w for _, _, w in rows]))


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_late_rows_are_counted_alongside_and_ranked_both_ways(spark, rows):
    df = spark.createDataFrame(rows, "item string, t bigint, wm bigint")
    counts = sliding_counts(df, F.col("item"), F.col("t"), watermark_ms=F.col("wm"), late_too=True)
    full = brute_counts([(i, t) for i, t, _ in rows], 60, 1)
    admitted = brute_counts([(i, t) for i, t, _ in rows], 60, 1, [w for _, _, w in rows])
    got = {(r.window_end_ms, r.item_id): (r.cnt, r.late_cnt) for r in counts.collect()}
    assert got == {k: (admitted[k], n - admitted[k]) for k, n in full.items()}
    published, final = published_and_final(counts, 2)
    assert sorted(tuple(r) for r in published.collect()) == sorted(brute_topn(+admitted, 2))
    assert sorted(tuple(r) for r in final.collect()) == sorted(brute_topn(full, 2))


def test_counts_sum_to_sixty_per_row(spark, sf_small):
    from ringtide.plans.trending import sliding_counts_job, topic_records

    kept = topic_records(spark, sf_small).where(F.col("answer").contains("answer")).count()
    total = sliding_counts_job(spark, sf_small).agg(F.sum("cnt")).first()[0]
    assert total == 60 * kept


def test_counts_are_spread_by_hour_and_item_and_ranked_after_a_group_limit(spark, sf_small):
    from ringtide.plans.trending import trending_topn

    plan = trending_topn(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange hashpartitioning") == 3
    assert re.search(r"Exchange hashpartitioning\(end_block#\d+L?, item_id#\d+", plan)
    assert re.search(r"Exchange hashpartitioning\(end_block#\d+L?, window_end_ms#\d+", plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_records_near_a_ranking_of_their_question_are_counted_again(spark):
    ranked = spark.createDataFrame(
        [(5 * HOUR_MS, "q"), (9 * HOUR_MS + MIN, "q"), (5 * HOUR_MS, "")], "window_end_ms bigint, question string"
    )
    rows = [(q, h * HOUR_MS + ms) for q in ("q", "", "other") for h in range(-1, 12) for ms in (0, HOUR_MS - 1)]
    records = spark.createDataFrame([*rows, *rows, (None, 4 * HOUR_MS)], "question string, timestamp bigint")
    near = Counter((r.question, r.timestamp // HOUR_MS) for r in trending.records_near_ranking(records, ranked).collect())
    assert near == {("q", 4): 4, ("q", 8): 4, ("q", 9): 4, ("", 4): 4}


def test_answers_to_ranked_questions_match_brute_force(spark, tmp_path):
    # Chat turns made up for this test: blank, missing and repeated texts, ties, and two quiet hours.
    turns = [
        (f"q{i % 7}" if i % 11 else ("", None)[i % 2], f"answer {i % 3}" if i % 5 else "none", (i % 3 * 3 * 60 + i * 7 % 130) * MIN - i)
        for i in range(120)
    ]
    turns += turns[:30]
    sent = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    values = [bytearray(json.dumps({"question": q, "answer": a, "timestamp": t}).encode()) for q, a, t in turns]
    columns = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    messages = [(None, v, "chat", 0, i, sent, 0) for i, v in enumerate([*values, None])]
    spark.createDataFrame(messages, columns).write.parquet(str(tmp_path / "chat_messages.parquet"))

    kept = [(q, a, t) for q, a, t in turns if q is not None and "answer" in a]
    pairs = brute_counts([((q, a), t) for q, a, t in kept], 60, 1)
    expected = set()
    for end, question, count, rank in brute_topn(brute_counts([(q, t) for q, _, t in kept], 60, 1), 5):
        fewer, answer = min((-n, a) for (e, (q, a)), n in pairs.items() if (e, q) == (end, question))
        expected.add((end, rank, question, count, answer, -fewer))
    got = [tuple(r) for r in trending.trending_question_answers(spark, str(tmp_path)).collect()]
    assert len(got) == len(expected) and set(got) == expected
