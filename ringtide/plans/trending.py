"""Trending jobs in batch form: sliding-window counts, Top-N, reports and the ranking sink.

In batch nothing is late: every accepted record counts in all of its windows.
The default job keeps records whose answer contains ``"answer"`` (literal,
case-sensitive), counts them per answer in 60-minute windows sliding by one
minute and keeps the top 5 per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.operators.common import checked_broadcast, landed
from ringtide.operators.decode import accepted_records, decode_envelope, decode_legacy_lines
from ringtide.operators.sink import ParquetRankingSink, append_new_rankings, write_text_reports
from ringtide.functions.report import BOTTOM_RULE, COUNT_LABEL, END_TIME_LABEL, ITEM_LABEL, TOP_RULE
from ringtide.plans.chat import CHAT_DECODED_CTE, LEGACY_DECODED_CTE
from ringtide.operators.windows import (
    HOUR_MS,
    MINUTE_MS,
    counts_only,
    sliding_counts,
    top_n_per_window,
    window_reports,
)
from ringtide.session import run_dir, use_utc
from ringtide.sources.tables import read_table

# The answer filter of the trending job: keep answers containing this text.
ANSWER_MARK = "answer"
TOP_N = 5


def answer_filter(answer: Column) -> Column:
    return answer.contains(ANSWER_MARK)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return accepted_records(decode_envelope(read_table(spark, tables_dir, "chat_messages"), carry=()))


def chat_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted chat records whose answer contains ``"answer"`` (literal, case-sensitive, anywhere)."""
    return topic_records(spark, tables_dir).where(answer_filter(F.col("answer"))).select(
        "question", "answer", "timestamp"
    )


def trending_counts(
    records: DataFrame,
    item: str = "answer",
    size_ms: int = HOUR_MS,
    slide_ms: int = MINUTE_MS,
) -> DataFrame:
    kept = records.where(answer_filter(F.col("answer")))
    return sliding_counts(kept, F.col(item), F.col("timestamp"), size_ms, slide_ms)


def sliding_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-answer counts of every sliding hour window (one-minute slide)."""
    return counts_only(trending_counts(topic_records(spark, tables_dir)))


def trending_topn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 answers of every sliding hour window."""
    return top_n_per_window(trending_counts(topic_records(spark, tables_dir)), TOP_N)


def trending_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 answers of every sliding hour window."""
    return top_n_per_window(trending_counts(topic_records(spark, tables_dir)), 3)


def trending_topn_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 questions (exact text) of every sliding hour window, same answer filter."""
    return top_n_per_window(trending_counts(topic_records(spark, tables_dir), item="question"), TOP_N)


def trending_topn_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 answers per tumbling clock hour."""
    counts = trending_counts(topic_records(spark, tables_dir), size_ms=HOUR_MS, slide_ms=HOUR_MS)
    return top_n_per_window(counts, TOP_N)


def trending_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one leaderboard text block per sliding hour window to text files; return the blocks written."""
    ranked = top_n_per_window(trending_counts(topic_records(spark, tables_dir)), TOP_N, keep_block=True)
    reports = landed(window_reports(ranked), "window_reports")
    write_text_reports(reports, f"{run_dir(spark, 'report-text')}/reports")
    return reports


def trending_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 answers per sliding hour window over the topic and the legacy dump together."""
    topic = topic_records(spark, tables_dir).select("answer", "timestamp")
    legacy = accepted_records(
        decode_legacy_lines(read_table(spark, tables_dir, "legacy_chat_log"))
    ).select("answer", "timestamp")
    return top_n_per_window(trending_counts(topic.unionByName(legacy)), TOP_N)


def trending_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each window's top 3 to the ranking sink table, skipping stored window-item pairs.

    The sink starts as a copy of ``item_buy_counts`` in a fresh folder below the
    checkpoint folder; the job appends once and returns the whole table.
    """
    ranked = top_n_per_window(trending_counts(topic_records(spark, tables_dir)), 3)
    sink = ParquetRankingSink(spark, f"{run_dir(spark, 'ranking-sink')}/item_buy_counts")
    sink.seed(read_table(spark, tables_dir, "item_buy_counts"))
    append_new_rankings(ranked, sink)
    return sink.read()


def reconcile_sink(stored: DataFrame, ranked: DataFrame) -> DataFrame:
    """Window-item pairs that the ranking table lacks, repeats, miscounts or should not hold.

    A pair is right, and left out, if exactly one stored row has it with the ranking's count.
    """
    pair = ["create_date", "item_id"]
    held = stored.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_stored"), F.min("buy_count").alias("min_stored"), F.max("buy_count").alias("max_stored")
    )
    due = ranked.select(F.timestamp_millis("window_end_ms").alias("create_date"), "item_id", F.col("cnt").alias("true_count"))
    right = (F.col("n_stored") == 1) & F.col("min_stored").eqNullSafe(F.col("true_count"))
    return (
        held.join(due, pair, "full")
        .withColumn("n_stored", F.coalesce("n_stored", F.lit(0)))
        .where(~right)
        .select(*pair, "n_stored", "min_stored", "max_stored", "true_count")
    )


def sink_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of ``item_buy_counts`` against the top 3 of every window, recomputed from the topic."""
    return reconcile_sink(read_table(spark, tables_dir, "item_buy_counts"), trending_top3(spark, tables_dir))


def trending_question_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent answer to each of the top 5 questions of every sliding hour window.

    Question-answer pairs are counted per window like single items, but only from records
    that lie within an hour's reach of a window that ranks their question.
    """
    kept = topic_records(spark, tables_dir).where(answer_filter(F.col("answer")) & F.col("question").isNotNull())
    records = kept.select("question", "answer", "timestamp").checkpoint()
    ranked = top_n_per_window(trending_counts(records, item="question"), TOP_N).select(
        "window_end_ms", "rnk", F.col("item_id").alias("question"), F.col("cnt").alias("question_cnt")
    ).checkpoint()
    pairs = sliding_counts(
        records_near_ranking(records, ranked), F.struct("question", "answer"), F.col("timestamp")
    ).select("window_end_ms", "item_id.question", "item_id.answer", "cnt")
    best = F.min(F.struct((-F.col("cnt")).alias("fewer"), "answer")).alias("best")
    return (
        ranked.join(pairs.groupBy("window_end_ms", "question").agg(best), ["window_end_ms", "question"])
        .select(
            "window_end_ms", "rnk", "question", "question_cnt",
            F.col("best.answer").alias("answer"), (-F.col("best.fewer")).alias("answer_cnt"),
        )
    )


def records_near_ranking(records: DataFrame, ranked: DataFrame) -> DataFrame:
    """The records of clock hours that a window ranking their question overlaps.

    These include all records that such a window counts. A question takes one row an hour here,
    however many windows rank it.
    """
    first_hour = F.floor((F.col("window_end_ms") - F.lit(HOUR_MS)) / F.lit(HOUR_MS))
    last_hour = F.floor((F.col("window_end_ms") - F.lit(1)) / F.lit(HOUR_MS))
    hours = ranked.select("question", F.explode(F.sequence(first_hour, last_hour)).alias("hour")).distinct()
    timed = records.withColumn("hour", F.floor(F.col("timestamp") / F.lit(HOUR_MS)))
    return timed.join(checked_broadcast(hours), ["question", "hour"], "left_semi")


def rank_changes(ranked: DataFrame, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Items that entered or left the ranking between consecutive window ends.

    ``entered``: in the ranking at ``window_end_ms`` but not one slide earlier
    (``rnk`` is the new rank); ``left``: in the ranking one slide earlier but
    not at ``window_end_ms`` (``rnk`` is the old rank). Both sides hold at most
    N rows per window, so the anti joins are on small inputs; the ranking is
    materialised once and read by both sides.
    """
    keys = ["window_end_ms", "item_id"]
    current = ranked.select(*keys, "rnk").checkpoint()
    previous = current.select((F.col("window_end_ms") + F.lit(slide_ms)).alias("window_end_ms"), "item_id", "rnk")
    entered = current.join(previous.select(*keys), keys, "left_anti").withColumn("change", F.lit("entered"))
    left = previous.join(current.select(*keys), keys, "left_anti").withColumn("change", F.lit("left"))
    return entered.unionByName(left).select("window_end_ms", "item_id", "change", "rnk")


def trending_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers entering or leaving the top 5 from one sliding window to the next (alerting on new trends)."""
    ranked = top_n_per_window(trending_counts(topic_records(spark, tables_dir)), TOP_N)
    return rank_changes(ranked)


# DuckDB reference SQL over the table views, used by the tests as an independent check.
def counts_sql(kept: str, size_minutes: int = 60, slide_minutes: int = 1, admitted: bool = False) -> str:
    """Window counts over CTE ``kept`` (item_id, ts_ms[, wm]); with ``admitted``, only ends above wm."""
    end = f"(CAST(floor(ts_ms / ({slide_minutes} * 60000.0)) AS BIGINT) + i) * {slide_minutes} * 60000"
    admit = f"AND (wm IS NULL OR {end} > wm)" if admitted else ""
    return f"""
  SELECT {end} AS window_end_ms, item_id, count(*) AS cnt
  FROM {kept}, range(1, {size_minutes // slide_minutes} + 1) g(i)
  WHERE item_id IS NOT NULL {admit}
  GROUP BY 1, 2"""


def ranked_sql(counts: str, n: int) -> str:
    return f"""
  SELECT window_end_ms, item_id, cnt,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS rnk
  FROM ({counts}) QUALIFY rnk <= {n}"""


def report_sql(ranked: str) -> str:
    """Leaderboard blocks of a ranked query (whole-second window ends)."""
    return f"""
SELECT window_end_ms,
       '{TOP_RULE}' || chr(10) || '{END_TIME_LABEL}'
       || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO ' || rnk || ': {ITEM_LABEL} = ' || item_id || ' {COUNT_LABEL} = ' || cnt || chr(10), '' ORDER BY rnk)
       || '{BOTTOM_RULE}' || chr(10) || chr(10) AS report
FROM ({ranked}) GROUP BY window_end_ms"""


def sink_sql(ranked: str) -> str:
    """The ranking table after appending the ranked rows whose (window end, item) it lacks."""
    return f"""
WITH new_rows AS (
  SELECT item_id, cnt AS buy_count, to_timestamp(window_end_ms // 1000) AS create_date FROM ({ranked}) r
  WHERE NOT EXISTS (SELECT 1 FROM item_buy_counts b
                    WHERE b.create_date = to_timestamp(r.window_end_ms // 1000) AND b.item_id = r.item_id)
)
SELECT item_id, buy_count, create_date FROM item_buy_counts
UNION ALL
SELECT item_id, buy_count, create_date FROM new_rows"""


_TOPIC_KEPT = "(SELECT {item} AS item_id, ts_ms FROM decoded WHERE reason IS NULL AND contains(answer, 'answer'))"


def _batch_sql(item: str, size: int, slide: int, n: int | None) -> str:
    counts = counts_sql(_TOPIC_KEPT.format(item=item), size, slide)
    return "WITH" + CHAT_DECODED_CTE + "\n" + (ranked_sql(counts, n) if n else counts)


TRENDING_TOPN_SQL = _batch_sql("answer", 60, 1, 5)
TRENDING_TOP3_SQL = _batch_sql("answer", 60, 1, 3)
TRENDING_TOPN_HOURLY_SQL = _batch_sql("answer", 60, 60, 5)
TRENDING_TOPN_BY_QUESTION_SQL = _batch_sql("question", 60, 1, 5)
SLIDING_COUNTS_SQL = _batch_sql("answer", 60, 1, None)
TRENDING_REPORT_SQL = "WITH" + CHAT_DECODED_CTE + report_sql(ranked_sql(counts_sql(_TOPIC_KEPT.format(item="answer")), 5))
TRENDING_JDBC_SQL = "WITH" + CHAT_DECODED_CTE + ", ranked AS (" + ranked_sql(counts_sql(_TOPIC_KEPT.format(item="answer")), 3) + ")" + sink_sql("SELECT * FROM ranked").replace("WITH new_rows", ", new_rows", 1)
TRENDING_ALL_SOURCES_SQL = (
    "WITH" + CHAT_DECODED_CTE + "," + LEGACY_DECODED_CTE + ",\nall_kept AS ("
    "SELECT answer AS item_id, ts_ms FROM decoded WHERE reason IS NULL AND contains(answer, 'answer') "
    "UNION ALL SELECT answer, ts_ms FROM legacy WHERE reason IS NULL AND contains(answer, 'answer'))\n"
    + ranked_sql(counts_sql("all_kept"), 5)
)

SINK_RECONCILE_SQL = (
    "WITH" + CHAT_DECODED_CTE + ", ranked AS (" + ranked_sql(counts_sql(_TOPIC_KEPT.format(item="answer")), 3) + ")"
    + """, held AS (
  SELECT create_date, item_id, count(*) AS n_stored, min(buy_count) AS min_stored, max(buy_count) AS max_stored
  FROM item_buy_counts GROUP BY 1, 2
), due AS (SELECT to_timestamp(window_end_ms // 1000) AS create_date, item_id, cnt AS true_count FROM ranked)
SELECT create_date, item_id, coalesce(n_stored, 0) AS n_stored, min_stored, max_stored, true_count
FROM held FULL JOIN due USING (create_date, item_id)
WHERE n_stored IS DISTINCT FROM 1 OR min_stored IS DISTINCT FROM true_count"""
)

TRENDING_QUESTION_ANSWERS_SQL = (
    "WITH" + CHAT_DECODED_CTE + ", ranked AS (" + ranked_sql(counts_sql(_TOPIC_KEPT.format(item="question")), 5) + ")"
    + """, answers AS (
  SELECT r.window_end_ms, r.rnk, r.item_id AS question, r.cnt AS question_cnt, d.answer, count(*) AS answer_cnt
  FROM ranked r JOIN decoded d ON d.question = r.item_id AND d.reason IS NULL AND contains(d.answer, 'answer')
   AND d.ts_ms >= r.window_end_ms - 3600000 AND d.ts_ms < r.window_end_ms
  GROUP BY ALL
)
SELECT window_end_ms, rnk, question, question_cnt, answer, answer_cnt FROM answers
QUALIFY row_number() OVER (PARTITION BY window_end_ms, rnk ORDER BY answer_cnt DESC, answer) = 1"""
)

TRENDING_RANK_CHANGES_SQL = (
    "WITH" + CHAT_DECODED_CTE + ", ranked AS (" + ranked_sql(counts_sql(_TOPIC_KEPT.format(item="answer")), 5) + ")"
    + """
SELECT c.window_end_ms, c.item_id, 'entered' AS change, c.rnk FROM ranked c
WHERE NOT EXISTS (SELECT 1 FROM ranked p WHERE p.window_end_ms = c.window_end_ms - 60000 AND p.item_id = c.item_id)
UNION ALL
SELECT p.window_end_ms + 60000, p.item_id, 'left', p.rnk FROM ranked p
WHERE NOT EXISTS (SELECT 1 FROM ranked c WHERE c.window_end_ms = p.window_end_ms + 60000 AND c.item_id = p.item_id)"""
)

CHAT_FILTER_SQL = (
    "WITH" + CHAT_DECODED_CTE + """
SELECT question, answer, ts_ms AS "timestamp" FROM decoded WHERE reason IS NULL AND contains(answer, 'answer')"""
)
