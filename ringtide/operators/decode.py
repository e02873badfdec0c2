"""Decoding the chat topic and the legacy JSON-lines dump into chat records.

Every input row lands in exactly one of two outputs: accepted chat records or
the quarantine (rejects with a reason). Both outputs come from one projection,
so a job that needs both reads its input once (see the streaming jobs, which
write both from one micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.functions.chat_json import decode_chat_json, encode_chat_json

ENVELOPE_KEY = ["topic", "partition", "offset"]
LEGACY_KEY = ["file_name", "line_no"]


ENVELOPE_TEXT_COLUMNS = ("topic", "partition", "offset", "broker_time", "key", "value")


def decode_envelope(envelope: DataFrame, carry: tuple[str, ...] = ENVELOPE_TEXT_COLUMNS) -> DataFrame:
    """Decode topic messages (Kafka envelope: key, value, topic, partition, offset, timestamp).

    Returns the ``carry`` columns of the envelope (``broker_time`` is the broker
    timestamp, ``key`` and ``value`` are UTF-8 text) and the decoded fields
    ``question``, ``answer``, ``timestamp`` (epoch ms), ``reason`` and
    ``rejected_timestamp``. Carry only what the job needs: the decoded rows pass a
    generator barrier, so unused envelope columns would still be scanned.
    """
    available = {
        "topic": F.col("topic"),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "broker_time": F.col("timestamp"),
        "key": F.col("key").cast("string"),
        "value": F.col("value").cast("string"),
    }
    texts = envelope.select(
        *[available[c].alias(c) for c in carry if c != "value"],
        available["value"].alias("value"),
    )
    decoded = decode_chat_json(texts, "value")
    return decoded if "value" in carry else decoded.drop("value")


def accepted_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def accepted_or_fail(decoded: DataFrame) -> DataFrame:
    """All records of a source that must hold valid messages only: the first bad one fails the job."""
    complaint = F.concat(F.lit("invalid chat message: "), F.col("reason"))
    return decoded.where(F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(complaint).cast("boolean")))


def rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())


def clean_legacy_line(line) -> F.Column:
    """A legacy line without its leading byte-order mark and surrounding blanks, tabs and CRs."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \t\r]+|[ \t\r]+$", "")


def decode_legacy_lines(lines: DataFrame) -> DataFrame:
    """Decode legacy dump lines (file_name, line_no, line); empty lines are skipped.

    Returns file_name, line_no, the stored line, and the decoded fields with the
    legacy timestamp rule (13-digit epoch ms or 17-digit packed calendar time).
    """
    cleaned = lines.select(*LEGACY_KEY, "line", clean_legacy_line(F.col("line")).alias("text")).where(
        F.col("text") != ""
    )
    return decode_chat_json(cleaned, "text", "legacy").drop("text")


def chat_message_value() -> F.Column:
    """The compact JSON message value of decoded chat records."""
    return encode_chat_json(F.col("question"), F.col("answer"), F.col("timestamp"))
