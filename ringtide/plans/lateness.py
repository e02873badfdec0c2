"""The streams' event-time rule evaluated on whole tables: late rows and admitted counts.

A stream triggered once per arrival second has, for every second, a watermark
(largest event time of earlier seconds minus a delay); a row counts only in
windows that end after its second's watermark. Given the arrival log as a
table, these jobs compute what such a stream drops and counts, in batch. They
also serve as the reference the streaming jobs are checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.operators.decode import accepted_records, decode_envelope
from ringtide.operators.watermark import with_batch_watermark
from ringtide.operators.windows import MINUTE_MS, counts_only, sliding_counts, top_n_per_window
from ringtide.session import use_utc
from ringtide.plans.chat import decoded_cte
from ringtide.plans.topic import RESUME_STARTS_CTE
from ringtide.plans.trending import TRENDING_TOPN_SQL, counts_sql, ranked_sql, report_sql, sink_sql
from ringtide.sources.tables import read_table

TRENDING_DELAY_MS = 10_000
CANDIDATE_DELAYS_S = (0, 10, 60, 600, 3600, 7200)
SENSOR_DELAY_MS = 5_000
WINDOWS_PER_ROW = 60
ANSWER_MARK = "answer"


def _floor_to(x, step: int):
    return x - F.pmod(x, F.lit(step))


def marked_topic_records(spark: SparkSession, tables_dir: str, envelope: DataFrame | None = None) -> DataFrame:
    """Accepted topic records with their arrival second's ``watermark_ms`` (10 s delay)."""
    use_utc(spark)
    if envelope is None:
        envelope = read_table(spark, tables_dir, "chat_messages")
    decoded = decode_envelope(envelope, carry=("topic", "partition", "offset", "broker_time"))
    records = accepted_records(decoded).select("topic", "partition", "offset", "broker_time", "answer", "timestamp")
    return with_batch_watermark(records, F.col("broker_time"), F.col("timestamp"), TRENDING_DELAY_MS)


def admitted_counts(
    marked: DataFrame, item: str = "answer", size_ms: int = 60 * MINUTE_MS, late_too: bool = False
) -> DataFrame:
    kept = marked.where(F.col("answer").contains(ANSWER_MARK))
    return sliding_counts(
        kept, F.col(item), F.col("timestamp"), size_ms, MINUTE_MS, watermark_ms=F.col("watermark_ms"), late_too=late_too
    )


def stream_rule_topn(spark: SparkSession, tables_dir: str, n: int = 5, envelope: DataFrame | None = None) -> DataFrame:
    """Rankings a per-second stream emits over the whole topic (all windows closed at the end)."""
    return top_n_per_window(admitted_counts(marked_topic_records(spark, tables_dir, envelope)), n)


def stream_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts a per-second stream emits over the whole topic."""
    return counts_only(admitted_counts(marked_topic_records(spark, tables_dir)))


def ranking_corrections(published: DataFrame, final: DataFrame) -> DataFrame:
    """Window items whose count or rank differs between two rankings; nulls where one does not rank the item."""
    keys = ["window_end_ms", "item_id"]
    before = published.select(*keys, F.col("cnt").alias("stream_cnt"), F.col("rnk").alias("stream_rnk"))
    after = final.select(*keys, F.col("cnt").alias("final_cnt"), F.col("rnk").alias("final_rnk"))
    same = F.col("stream_cnt").eqNullSafe(F.col("final_cnt")) & F.col("stream_rnk").eqNullSafe(F.col("final_rnk"))
    return before.join(after, keys, "full").where(~same)


# Which ranking of a window an item's count belongs to.
IN_BOTH, PUBLISHED, FINAL = 0, 1, 2


def published_and_final(counts: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Each window's top ``n`` without its late records, and with them, from (..., cnt, late_cnt).

    Most items have no late records in a window, so they count the same in both rankings. The
    best of these and the best of the others, by either count, hold both rankings.
    """
    one = F.struct(F.lit(IN_BOTH).alias("ranking"), "cnt")
    two = [
        F.struct(F.lit(PUBLISHED).alias("ranking"), "cnt"),
        F.struct(F.lit(FINAL).alias("ranking"), (F.col("cnt") + F.col("late_cnt")).alias("cnt")),
    ]
    counted = F.when(F.col("late_cnt") > 0, F.array(*two)).otherwise(F.array(one))
    entries = counts.select("window_end_ms", "item_id", F.inline(counted)).where(F.col("cnt") > 0)
    best = top_n_per_window(entries, n, keep_block=True, parts=("ranking",)).checkpoint()
    published, final = (
        top_n_per_window(best.where(F.col("ranking").isin(IN_BOTH, which)), n, parts=()) for which in (PUBLISHED, FINAL)
    )
    return published, final


def trending_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to correct in the stream's published top 5 once late records are counted too.

    Both rankings come from one count of the decoded records.
    """
    counts = admitted_counts(marked_topic_records(spark, tables_dir), late_too=True)
    return ranking_corrections(*published_and_final(counts, 5))


def window_lateness(marked: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per ranked window, the longest delay in ms that still publishes it wrong; null if every delay gets it right.

    ``marked`` has ``item_id``, ``timestamp`` and ``seen_ms``, the largest event time of earlier
    seconds. A window's ranking comes out wrong exactly if a record of one of its ranked items
    is left out: that lowers the item's count. Leaving out other items' records moves nothing up.
    """
    pane = _floor_to(F.col("timestamp"), MINUTE_MS)
    latest = marked.groupBy("item_id", pane.alias("pane")).agg(F.max("seen_ms").alias("seen_ms"))
    first_end = F.col("pane") + F.lit(MINUTE_MS)
    last_end = F.least(F.col("pane") + F.lit(WINDOWS_PER_ROW * MINUTE_MS), _floor_to(F.col("seen_ms"), MINUTE_MS))
    missed = (
        latest.where(F.col("seen_ms") >= first_end)
        .select("item_id", "seen_ms", F.explode(F.sequence(first_end, last_end, F.lit(MINUTE_MS))).alias("window_end_ms"))
        .groupBy("window_end_ms", "item_id")
        .agg(F.max(F.col("seen_ms") - F.col("window_end_ms")).alias("behind_ms"))
    )
    return (
        ranked.select("window_end_ms", "item_id")
        .join(missed, ["window_end_ms", "item_id"], "left")
        .groupBy("window_end_ms")
        .agg(F.max("behind_ms").alias("behind_ms"))
    )


def watermark_delay_choice(spark: SparkSession, tables_dir: str, delays_s: tuple[int, ...] = CANDIDATE_DELAYS_S) -> DataFrame:
    """What each candidate watermark delay costs: late and lost records, and windows published with a wrong top 5.

    The topic is decoded and counted once. How far a record or window lies behind the event
    times already seen tells for every delay at once whether it comes out right.
    """
    marked = marked_topic_records(spark, tables_dir).where(F.col("answer").contains(ANSWER_MARK)).select(
        F.col("answer").alias("item_id"), "timestamp", (F.col("watermark_ms") + F.lit(TRENDING_DELAY_MS)).alias("seen_ms")
    )
    full = top_n_per_window(sliding_counts(marked, F.col("item_id"), F.col("timestamp")), 5)
    behind_first = F.col("seen_ms") - _floor_to(F.col("timestamp"), MINUTE_MS) - F.lit(MINUTE_MS)
    behind_last = behind_first - F.lit((WINDOWS_PER_ROW - 1) * MINUTE_MS)

    def per_delay(rows: DataFrame, **behind) -> DataFrame:
        counts = [
            F.struct(
                F.lit(delay).cast("bigint").alias("delay_s"),
                *[F.count_if(by >= F.lit(delay * 1000)).alias(name) for name, by in behind.items()],
                F.count(F.lit(1)).alias("n_rows"),
            )
            for delay in delays_s
        ]
        return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))

    records = per_delay(marked, n_late=behind_first, n_lost=behind_last).drop("n_rows")
    windows = per_delay(window_lateness(marked, full), n_wrong=F.col("behind_ms")).withColumnRenamed("n_rows", "n_windows")
    return records.join(windows, "delay_s").select("delay_s", "n_late", "n_lost", "n_windows", "n_wrong")


def late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records that the watermark shut out of at least one of their 60 windows.

    ``dropped_windows`` counts the windows ending at or below the record's
    watermark; 60 means the record counts nowhere.
    """
    marked = marked_topic_records(spark, tables_dir).where(F.col("answer").contains(ANSWER_MARK))
    first_end = _floor_to(F.col("timestamp"), MINUTE_MS) + F.lit(MINUTE_MS)
    behind = F.floor((F.col("watermark_ms") - first_end) / F.lit(MINUTE_MS)) + F.lit(1)
    dropped = F.least(behind, F.lit(WINDOWS_PER_ROW)).cast("int")
    return (
        marked.where(F.col("watermark_ms") >= first_end)
        .select(
            "topic",
            "partition",
            "offset",
            F.col("answer").alias("item_id"),
            "timestamp",
            "watermark_ms",
            dropped.alias("dropped_windows"),
        )
    )


def marked_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    readings = read_table(spark, tables_dir, "sensor_readings").select("sensor_id", "reading_ms", "received_at")
    return with_batch_watermark(readings, F.col("received_at"), F.col("reading_ms"), SENSOR_DELAY_MS, materialize=False)


def sensor_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor readings whose one-minute window had closed before they arrived."""
    marked = marked_sensor_readings(spark, tables_dir)
    window_end = _floor_to(F.col("reading_ms"), MINUTE_MS) + F.lit(MINUTE_MS)
    return marked.where(window_end <= F.col("watermark_ms")).select(
        "sensor_id", "reading_ms", "received_at", "watermark_ms"
    )


def sensor_stream_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed one-minute windows of the sensor stream (5 s watermark), as the stream reports them."""
    marked = marked_sensor_readings(spark, tables_dir)
    counts = sliding_counts(
        marked, F.col("sensor_id"), F.col("reading_ms"), MINUTE_MS, MINUTE_MS, watermark_ms=F.col("watermark_ms")
    )
    final_watermark = marked.select(F.max("reading_ms") - F.lit(SENSOR_DELAY_MS)).scalar()
    return counts.where(F.col("window_end_ms") <= final_watermark).select(
        "window_end_ms", F.col("item_id").alias("sensor_id"), "cnt"
    )


# DuckDB reference SQL over the table views, used by the tests as an independent check.
def arrival_marks_sql(rows: str, arrival: str, event: str, delay_ms: int) -> str:
    """CTEs ``secs``, ``marks`` and ``marked``: each row of CTE ``rows`` with its arrival second's watermark."""
    return f"""
secs AS (SELECT epoch_ms({arrival}) // 1000 AS sec, max({event}) AS smax FROM {rows} GROUP BY 1),
marks AS (
  SELECT sec, max(smax) OVER (ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} AS wm
  FROM secs
),
marked AS (SELECT r.*, m.wm FROM {rows} r JOIN marks m ON m.sec = epoch_ms(r.{arrival}) // 1000)"""


def topic_rule_cte(source: str = "chat_messages") -> str:
    """CTEs through ``marked``: accepted records of ``source`` with their watermark (10 s delay)."""
    return (
        decoded_cte(source)
        + ",\naccepted AS (SELECT * FROM decoded WHERE reason IS NULL),"
        + arrival_marks_sql("accepted", "broker_time", "ts_ms", TRENDING_DELAY_MS)
    )


KEPT_MARKED = "(SELECT answer AS item_id, ts_ms, wm FROM marked WHERE contains(answer, 'answer'))"


def stream_topn_sql(n: int = 5, prefix: str = "", source: str = "chat_messages") -> str:
    return "WITH " + prefix + topic_rule_cte(source) + "\n" + ranked_sql(counts_sql(KEPT_MARKED, admitted=True), n)


STREAM_TOPN_SQL = stream_topn_sql(5)
STREAM_COUNTS_SQL = "WITH" + topic_rule_cte() + "\n" + counts_sql(KEPT_MARKED, admitted=True)
STREAM_REPORT_SQL = "WITH" + topic_rule_cte() + report_sql(ranked_sql(counts_sql(KEPT_MARKED, admitted=True), 5))
STREAM_JDBC_SQL = (
    "WITH" + topic_rule_cte() + ", ranked AS (" + ranked_sql(counts_sql(KEPT_MARKED, admitted=True), 3) + ")"
    + sink_sql("SELECT * FROM ranked").replace("WITH new_rows", ", new_rows", 1)
)
RESUME_GROUP_TOPN_SQL = stream_topn_sql(
    5,
    prefix=RESUME_STARTS_CTE.strip() + """,
resumed AS (
  SELECT m.* FROM chat_messages m JOIN starts s ON m.topic = s.topic AND m."partition" = s."partition"
  WHERE m."offset" >= s.start_offset
),""",
    source="resumed",
)

TRENDING_CORRECTIONS_SQL = f"""
WITH published AS ({STREAM_TOPN_SQL}), final AS ({TRENDING_TOPN_SQL})
SELECT window_end_ms, item_id, p.cnt AS stream_cnt, p.rnk AS stream_rnk, f.cnt AS final_cnt, f.rnk AS final_rnk
FROM published p FULL JOIN final f USING (window_end_ms, item_id)
WHERE p.cnt IS DISTINCT FROM f.cnt OR p.rnk IS DISTINCT FROM f.rnk"""

def _delay_sql(delay_s: int) -> str:
    """One candidate delay's row, by ranking every window again as the stream would under it."""
    kept = f"(SELECT answer AS item_id, ts_ms, wm + {TRENDING_DELAY_MS - delay_s * 1000} AS wm FROM marked WHERE contains(answer, 'answer'))"
    end = "(CAST(floor(ts_ms / 60000.0) AS BIGINT) + {}) * 60000"
    return f"""
SELECT CAST({delay_s} AS BIGINT) AS delay_s,
       (SELECT count(*) FROM {kept} WHERE wm >= {end.format(1)}) AS n_late,
       (SELECT count(*) FROM {kept} WHERE wm >= {end.format(60)}) AS n_lost,
       (SELECT count(DISTINCT window_end_ms) FROM final) AS n_windows,
       (SELECT count(DISTINCT window_end_ms)
        FROM ({ranked_sql(counts_sql(kept, admitted=True), 5)}) p FULL JOIN final f USING (window_end_ms, item_id)
        WHERE p.cnt IS DISTINCT FROM f.cnt OR p.rnk IS DISTINCT FROM f.rnk) AS n_wrong"""


WATERMARK_DELAY_CHOICE_SQL = (
    "WITH" + topic_rule_cte() + ", final AS (" + ranked_sql(counts_sql(KEPT_MARKED), 5) + ")"
    + " UNION ALL ".join(map(_delay_sql, CANDIDATE_DELAYS_S))
)

LATE_DROPS_SQL = (
    "WITH" + topic_rule_cte() + """
SELECT topic, "partition", "offset", answer AS item_id, ts_ms AS "timestamp", wm AS watermark_ms,
       CAST(least(floor((wm - (CAST(floor(ts_ms / 60000.0) AS BIGINT) + 1) * 60000) / 60000.0) + 1, 60) AS INTEGER)
         AS dropped_windows
FROM marked
WHERE contains(answer, 'answer') AND wm >= (CAST(floor(ts_ms / 60000.0) AS BIGINT) + 1) * 60000"""
)

_SENSOR_MARKED = "WITH" + arrival_marks_sql("sensor_readings", "received_at", "reading_ms", SENSOR_DELAY_MS) + """,
ended AS (SELECT *, (CAST(floor(reading_ms / 60000.0) AS BIGINT) + 1) * 60000 AS window_end_ms FROM marked)"""

SENSOR_LATE_ROWS_SQL = _SENSOR_MARKED + """
SELECT sensor_id, reading_ms, received_at, wm AS watermark_ms FROM ended WHERE window_end_ms <= wm"""

SENSOR_WATERMARK_SQL = _SENSOR_MARKED + f"""
SELECT window_end_ms, sensor_id, count(*) AS cnt FROM ended
WHERE (wm IS NULL OR window_end_ms > wm)
  AND window_end_ms <= (SELECT max(reading_ms) - {SENSOR_DELAY_MS} FROM sensor_readings)
GROUP BY 1, 2"""
