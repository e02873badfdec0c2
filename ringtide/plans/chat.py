"""Chat ingest jobs: decode and quarantine the topic and the legacy dump, publish, repair.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtide.functions.chat_json import BAD_TIMESTAMP, decode_chat_json, packed_to_epoch_ms
from ringtide.operators.decode import (
    ENVELOPE_KEY,
    ENVELOPE_TEXT_COLUMNS,
    LEGACY_KEY,
    accepted_or_fail,
    accepted_records,
    chat_message_value,
    decode_envelope,
    decode_legacy_lines,
    rejected_records,
)
from ringtide.operators.common import checked_broadcast, landed
from ringtide.operators.sequence import with_global_index
from ringtide.session import use_utc
from ringtide.sources.tables import read_table

ARRIVAL_ORDER = ["broker_time", "partition", "offset"]


def decoded_topic(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ENVELOPE_TEXT_COLUMNS) -> DataFrame:
    use_utc(spark)
    return decode_envelope(read_table(spark, tables_dir, "chat_messages"), carry)


def decoded_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_legacy_lines(read_table(spark, tables_dir, "legacy_chat_log"))


def chat_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed chat records of every topic message that passes validation.

    With ``strict``, a message that does not pass fails the job.
    """
    accepted = accepted_or_fail if strict else accepted_records
    return accepted(decoded_topic(spark, tables_dir, tuple(ENVELOPE_KEY))).select(
        *ENVELOPE_KEY, "question", "answer", "timestamp"
    )


def chat_strict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where ``chat_decode(..., strict=True)`` would stop on each partition, and how far it would get.

    Messages are decoded once, for the first rejected offset of each partition; the
    messages before it are then counted from their offsets alone.
    """
    decoded = decoded_topic(spark, tables_dir, tuple(ENVELOPE_KEY))
    stops = rejected_records(decoded).groupBy("topic", "partition").agg(F.min(F.struct("offset", "reason")).alias("stop"))
    stops = checked_broadcast(stops.select("topic", "partition", F.col("stop.offset").alias("stop_offset"), "stop.reason"))
    messages = read_table(spark, tables_dir, "chat_messages").select(*ENVELOPE_KEY)
    before = F.col("stop_offset").isNull() | (F.col("offset") < F.col("stop_offset"))
    return (
        messages.join(stops, ["topic", "partition"], "left")
        .groupBy("topic", "partition", "stop_offset", "reason")
        .agg(F.count_if(before).alias("n_accepted"))
    )


def chat_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chat record per set of repeated sends (same topic, key and value), with the number of sends.

    Repeats are folded before decoding, so each distinct message is parsed once.
    """
    use_utc(spark)
    sends = read_table(spark, tables_dir, "chat_messages").groupBy("topic", "key", F.col("value").cast("string").alias("value"))
    first_sends = sends.agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.count(F.lit(1)).alias("n_sends")
    ).select("topic", "first.partition", "first.offset", "value", "n_sends")
    return accepted_records(decode_chat_json(first_sends, "value")).select(
        *ENVELOPE_KEY, "question", "answer", "timestamp", "n_sends"
    )


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions that the service failed to answer, how often, and the answer they usually get otherwise.

    Repeated sends count once. Records are counted per question and answer first, so a
    question that everyone asks takes few rows into the second step.
    """
    records = chat_dedup(spark, tables_dir).where(F.col("question").isNotNull())
    counts = records.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("n"))
    failed = F.col("answer").isin("", "no-answer") | F.col("answer").startswith("fallback-")
    usual = F.min(F.when(~failed, F.struct((-F.col("n")).alias("fewer"), "answer")))
    summed = counts.groupBy("question").agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_unanswered"),
        F.sum(F.when(failed, 0).otherwise(F.col("n"))).alias("n_answered"),
        usual.alias("usual"),
    )
    return summed.where("n_unanswered > 0").select(
        "question", "n_unanswered", "n_answered", F.col("usual.answer").alias("usual_answer"),
        F.coalesce(-F.col("usual.fewer"), F.lit(0)).cast("bigint").alias("usual_cnt"),
    )


def chat_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic messages that fail validation to a quarantine table, with the first failing reason."""
    rejects = rejected_records(decoded_topic(spark, tables_dir, (*ENVELOPE_KEY, "key", "value")))
    return landed(rejects.select(*ENVELOPE_KEY, "key", "value", "reason"), "chat_quarantine")


def chat_packed_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover messages rejected only for a packed ``yyyyMMddHHmmss`` + 3-digit timestamp."""
    rejected = decoded_topic(spark, tables_dir, tuple(ENVELOPE_KEY)).where(F.col("reason") == BAD_TIMESTAMP)
    return (
        rejected.select(*ENVELOPE_KEY, "question", "answer", F.col("rejected_timestamp").alias("packed_text"))
        .withColumn("timestamp", packed_to_epoch_ms(F.col("packed_text")))
        .where(F.col("timestamp").isNotNull() & F.col("answer").isNotNull())
        .select(
            *ENVELOPE_KEY,
            "question",
            "answer",
            F.col("packed_text").cast("bigint").alias("packed"),
            "timestamp",
        )
    )


def publish_messages(records: DataFrame, order_cols: list[str]) -> DataFrame:
    """Keyed JSON messages: key ``key:<index>`` in ``order_cols`` order, compact JSON value."""
    indexed = with_global_index(records, order_cols, "record_index")
    return indexed.select(
        F.concat(F.lit("key:"), F.col("record_index").cast("string")).alias("key"),
        chat_message_value().alias("value"),
    )


def chat_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each accepted record once to an output topic table, keyed by its index in arrival order."""
    records = accepted_records(decoded_topic(spark, tables_dir, ("broker_time", "partition", "offset")))
    return landed(publish_messages(records, ARRIVAL_ORDER), "published_messages")


def legacy_chat_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy dump lines that pass validation, timestamps normalised to epoch ms."""
    return accepted_records(decoded_legacy(spark, tables_dir)).select(
        *LEGACY_KEY, "question", "answer", "timestamp"
    )


def legacy_chat_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write non-empty legacy lines that fail validation to a quarantine table, with the stored line."""
    return quarantine_legacy(decoded_legacy(spark, tables_dir))


def quarantine_legacy(decoded: DataFrame) -> DataFrame:
    return landed(rejected_records(decoded).select(*LEGACY_KEY, "line", "reason"), "legacy_quarantine")


def legacy_chat_migrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted legacy lines as chat messages (compact JSON, epoch ms) and quarantine the others.

    Returns the messages written.
    """
    decoded = decoded_legacy(spark, tables_dir)
    quarantine_legacy(decoded)
    return landed(accepted_records(decoded).select(*LEGACY_KEY, chat_message_value().alias("value")), "migrated_messages")


def quarantine_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic messages per reason and broker hour, with their share of the hour's messages.

    Watches producer health: a rising share of one reason points at a broken
    producer. Hours with no rejects give no rows.
    """
    decoded = decoded_topic(spark, tables_dir, ("broker_time",)).select(
        F.date_trunc("hour", F.col("broker_time")).alias("hour_start"), "reason"
    )
    per_reason = decoded.groupBy("hour_start", "reason").agg(F.count(F.lit(1)).alias("n_rejected"))
    hour = Window.partitionBy("hour_start")
    return (
        per_reason.withColumn("n_messages", F.sum("n_rejected").over(hour))
        .where(F.col("reason").isNotNull())
        .select(
            "hour_start",
            "reason",
            "n_rejected",
            "n_messages",
            (F.col("n_rejected") / F.col("n_messages")).alias("share"),
        )
    )


# DuckDB reference SQL over the table views, used by the tests as an independent check.
def decoded_cte(source: str = "chat_messages") -> str:
    """CTEs ``src`` .. ``decoded``: topic messages of ``source`` decoded with DuckDB's JSON reader."""
    return f"""
src AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM {source}
), parsed AS (
  SELECT *,
    CASE WHEN v IS NULL OR v = '' OR NOT json_valid(v) THEN false ELSE json_type(v) = 'OBJECT' END AS is_obj
  FROM src
), typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(v, '$.timestamp') END AS ts_type,
    CASE WHEN is_obj THEN json_extract_string(v, '$.timestamp') END AS ts_text,
    CASE WHEN is_obj THEN json_type(v, '$.answer') END AS answer_type
  FROM parsed
), ms AS (
  SELECT *,
    CASE
      WHEN ts_type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(ts_text AS BIGINT)
      WHEN ts_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(ts_text AS DOUBLE)) AS BIGINT)
      WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
    END AS ts_raw
  FROM typed
), decoded AS (
  SELECT topic, "partition", "offset", broker_time, key_text, v, ts_type, ts_text,
    CASE WHEN is_obj THEN json_extract_string(v, '$.question') END AS question,
    CASE WHEN is_obj THEN json_extract_string(v, '$.answer') END AS answer,
    CASE WHEN ts_raw BETWEEN -62135596800000 AND 253402300799999 THEN ts_raw END AS ts_ms,
    CASE
      WHEN NOT is_obj THEN 'malformed'
      WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ('question', 'answer', 'timestamp'))) > 0 THEN 'unknown_field'
      WHEN NOT coalesce(ts_raw BETWEEN -62135596800000 AND 253402300799999, false) THEN 'bad_timestamp'
      WHEN answer_type IS NULL OR answer_type = 'NULL' THEN 'null_answer'
    END AS reason
  FROM ms
)"""


CHAT_DECODED_CTE = decoded_cte()

CHAT_DECODE_SQL = (
    "WITH" + CHAT_DECODED_CTE + """
SELECT topic, "partition", "offset", question, answer, ts_ms AS "timestamp"
FROM decoded WHERE reason IS NULL"""
)

CHAT_DEDUP_SQL = (
    "WITH" + CHAT_DECODED_CTE + """
SELECT topic, arg_min("partition", (broker_time, "partition", "offset")) AS "partition",
       arg_min("offset", (broker_time, "partition", "offset")) AS "offset",
       any_value(question) AS question, any_value(answer) AS answer, any_value(ts_ms) AS "timestamp", count(*) AS n_sends
FROM decoded WHERE reason IS NULL GROUP BY topic, key_text, v"""
)

UNANSWERED_QUESTIONS_SQL = f"""
WITH sends AS ({CHAT_DEDUP_SQL}),
counts AS (
  SELECT question, answer, count(*) AS n, answer IN ('', 'no-answer') OR starts_with(answer, 'fallback-') AS failed
  FROM sends WHERE question IS NOT NULL GROUP BY question, answer
), ranked AS (SELECT *, row_number() OVER (PARTITION BY question, failed ORDER BY n DESC, answer) AS place FROM counts)
SELECT question, CAST(sum(n) FILTER (failed) AS BIGINT) AS n_unanswered,
       CAST(coalesce(sum(n) FILTER (NOT failed), 0) AS BIGINT) AS n_answered,
       max(answer) FILTER (NOT failed AND place = 1) AS usual_answer, coalesce(max(n) FILTER (NOT failed), 0) AS usual_cnt
FROM ranked GROUP BY question HAVING count(*) FILTER (failed) > 0"""

CHAT_STRICT_CHECK_SQL = (
    "WITH" + CHAT_DECODED_CTE + """,
stops AS (
  SELECT topic, "partition", min("offset") AS stop_offset, arg_min(reason, "offset") AS reason
  FROM decoded WHERE reason IS NOT NULL GROUP BY 1, 2
)
SELECT d.topic, d."partition", s.stop_offset, s.reason,
       count(*) FILTER (s.stop_offset IS NULL OR d."offset" < s.stop_offset) AS n_accepted
FROM decoded d LEFT JOIN stops s ON s.topic = d.topic AND s."partition" = d."partition"
GROUP BY 1, 2, 3, 4"""
)

CHAT_REJECTS_SQL = (
    "WITH" + CHAT_DECODED_CTE + """
SELECT topic, "partition", "offset", key_text AS key, v AS value, reason
FROM decoded WHERE reason IS NOT NULL"""
)

CHAT_PACKED_REPAIR_SQL = (
    "WITH" + CHAT_DECODED_CTE + """
SELECT topic, "partition", "offset", question, answer, CAST(ts_text AS BIGINT) AS packed,
       epoch_ms(try_strptime(substr(ts_text, 1, 14), '%Y%m%d%H%M%S')) AS "timestamp"
FROM decoded
WHERE reason = 'bad_timestamp' AND answer IS NOT NULL
  AND ts_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'VARCHAR') AND regexp_full_match(ts_text, '[0-9]{17}')
  AND try_strptime(substr(ts_text, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL"""
)

CHAT_PUBLISH_SQL = (
    "WITH" + CHAT_DECODED_CTE + """
SELECT 'key:' || CAST(row_number() OVER (ORDER BY broker_time, "partition", "offset") - 1 AS VARCHAR) AS key,
       CAST(json_object('question', question, 'answer', answer, 'timestamp', ts_ms) AS VARCHAR) AS value
FROM decoded WHERE reason IS NULL"""
)

# The legacy dump: strip a leading byte-order mark and surrounding blanks, skip empty lines,
# and read timestamps as 13-digit epoch ms or 17-digit packed calendar times.
LEGACY_DECODED_CTE = """
lg_cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS v
  FROM legacy_chat_log
), lg_parsed AS (
  SELECT *, CASE WHEN NOT json_valid(v) THEN false ELSE json_type(v) = 'OBJECT' END AS is_obj
  FROM lg_cleaned WHERE v <> ''
), lg_typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(v, '$.timestamp') END AS ts_type,
    CASE WHEN is_obj THEN json_extract_string(v, '$.timestamp') END AS ts_text,
    CASE WHEN is_obj THEN json_type(v, '$.answer') END AS answer_type
  FROM lg_parsed
), lg_ms AS (
  SELECT *,
    CASE
      WHEN ts_type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN NULL
      WHEN regexp_full_match(ts_text, '[0-9]{17}') THEN epoch_ms(try_strptime(substr(ts_text, 1, 14), '%Y%m%d%H%M%S'))
      WHEN regexp_full_match(ts_text, '[0-9]{13}') THEN CAST(ts_text AS BIGINT)
    END AS ts_raw
  FROM lg_typed
), legacy AS (
  SELECT file_name, line_no, line,
    CASE WHEN is_obj THEN json_extract_string(v, '$.question') END AS question,
    CASE WHEN is_obj THEN json_extract_string(v, '$.answer') END AS answer,
    ts_raw AS ts_ms,
    CASE
      WHEN NOT is_obj THEN 'malformed'
      WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ('question', 'answer', 'timestamp'))) > 0 THEN 'unknown_field'
      WHEN NOT coalesce(ts_raw BETWEEN -62135596800000 AND 253402300799999, false) THEN 'bad_timestamp'
      WHEN answer_type IS NULL OR answer_type = 'NULL' THEN 'null_answer'
    END AS reason
  FROM lg_ms
)"""

LEGACY_CHAT_DECODE_SQL = (
    "WITH" + LEGACY_DECODED_CTE + """
SELECT file_name, line_no, question, answer, ts_ms AS "timestamp" FROM legacy WHERE reason IS NULL"""
)

LEGACY_CHAT_REJECTS_SQL = (
    "WITH" + LEGACY_DECODED_CTE + """
SELECT file_name, line_no, line, reason FROM legacy WHERE reason IS NOT NULL"""
)

LEGACY_CHAT_MIGRATE_SQL = (
    "WITH" + LEGACY_DECODED_CTE + """
SELECT file_name, line_no, CAST(json_object('question', question, 'answer', answer, 'timestamp', ts_ms) AS VARCHAR) AS value
FROM legacy WHERE reason IS NULL"""
)

QUARANTINE_RATES_SQL = (
    "WITH" + CHAT_DECODED_CTE + """,
hours AS (SELECT date_trunc('hour', broker_time) AS hour_start, reason FROM decoded),
totals AS (SELECT hour_start, count(*) AS n_messages FROM hours GROUP BY 1)
SELECT h.hour_start, h.reason, count(*) AS n_rejected, t.n_messages, count(*) / t.n_messages AS share
FROM hours h JOIN totals t USING (hour_start)
WHERE h.reason IS NOT NULL
GROUP BY h.hour_start, h.reason, t.n_messages"""
)
