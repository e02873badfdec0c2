"""Decoding, validating and encoding chat records with built-in expressions.

A chat record is a JSON object with exactly the fields ``question``, ``answer``
and ``timestamp`` (epoch milliseconds). A message is parsed once, as a VARIANT,
which gives its field names, their values and the kind of each value. Everything
here runs on the JVM as built-in expressions; no row goes through Python.

Validation gives the first failing reason, in this order:

* ``malformed``: null or empty value, invalid JSON, or not a JSON object;
* ``unknown_field``: a field other than the three above;
* ``bad_timestamp``: timestamp missing, null, of the wrong kind, or outside the
  years 1 to 9999;
* ``null_answer``: answer missing or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAT_FIELDS = ("question", "answer", "timestamp")

# Rejection reasons, in the order they are checked.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TIMESTAMP = "bad_timestamp"
NULL_ANSWER = "null_answer"

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

def _in_range(ms: Column) -> Column:
    return ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def packed_to_epoch_ms(digits: Column) -> Column:
    """Epoch ms of a packed calendar time: 17 digits, ``yyyyMMddHHmmss`` then 3 ignored.

    The first 14 digits are read as a UTC wall-clock time at whole-second
    precision; a calendar time that doesn't exist (month 13, hour 99) gives null.
    """
    stamp = F.try_to_timestamp(
        F.concat(F.substring(digits, 1, 14), F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")
    )
    return F.when(digits.rlike(r"^[0-9]{17}$"), F.unix_millis(stamp))


def whole_part(number: Column) -> Column:
    """A number's text cut toward zero to a bigint, or null if it is too large for one."""
    plain = F.substring_index(number, ".", 1).try_cast("bigint")
    return F.when(number.rlike("[eE]"), number.try_cast("decimal(38,10)").try_cast("bigint")).otherwise(plain)


def lenient_timestamp_ms(is_number: Column, text: Column) -> Column:
    """Epoch ms from the topic's timestamp field, or null when it is not acceptable.

    Accepts a JSON number (a fraction is cut toward zero) or a string holding a
    whole number, within the years 1 to 9999.
    """
    ms = F.when(is_number, whole_part(text)).when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    return F.when(_in_range(ms), ms)


def legacy_timestamp_ms(is_number: Column, text: Column) -> Column:
    """Epoch ms from the legacy dump's timestamp field, or null when not acceptable.

    The value must be a JSON integer: 17 digits are a packed calendar time
    (see :func:`packed_to_epoch_ms`) and 13 digits are already epoch ms.
    """
    ms = (
        F.when(text.rlike(r"^[0-9]{17}$"), packed_to_epoch_ms(text))
        .when(text.rlike(r"^[0-9]{13}$"), text.try_cast("bigint"))
    )
    return F.when(is_number & _in_range(ms), ms)


def written_number(text: Column, field: str, value: Column) -> Column:
    """The number of a message's own ``field`` as it stands in the message.

    A VARIANT keeps a number's ``value`` but not its trailing zeros or exponent. A
    field of the same name inside another one doesn't count: fields named ``question``
    or ``answer`` can hold objects, and what they hold stands after their names.
    """
    found = F.regexp_extract_all(text, F.lit(f'"{field}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    equal = F.filter(found, lambda n: n.try_cast("double") == value.try_cast("double"))
    question = F.instr(text, '"question"')
    comes_first = (question == 0) | (F.instr(text, f'"{field}"') < question)
    return F.coalesce(F.when(comes_first, F.try_element_at(equal, F.lit(1))).otherwise(F.try_element_at(equal, F.lit(-1))), value)


DECODED_FIELDS = ("question", "answer", "timestamp", "reason", "rejected_timestamp")


def _is_number(kind: Column) -> Column:
    """Whether a ``schema_of_variant`` names a JSON number."""
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def decode_chat_json(df: DataFrame, text: str, timestamp_rule: str = "lenient") -> DataFrame:
    """Add the decoded fields of the JSON chat message in column ``text``.

    Added columns: ``question``, ``answer``, ``timestamp`` (epoch ms),
    ``reason`` (null when the message is accepted) and ``rejected_timestamp`` (the
    number or string given, where it is not acceptable, for repair jobs).
    ``timestamp_rule`` is ``"lenient"`` for the topic and ``"legacy"`` for the
    JSON-lines dump.

    The parser ignores what follows a value, so the message is parsed as the only
    item of a list. Only a message with a closing bracket could end that list early;
    it is parsed once more, inside an object, where a bracket ends nothing.

    Each parse runs once per row:

    * the work is split into successive projections, which Catalyst does not
      merge when that would repeat a non-trivial expression;
    * the result passes through a one-row generator (``inline``), so a filter
      on ``reason`` stays above the parse instead of being pushed into the scan
      with the parse copied into its condition.
    """
    passthrough = [c for c in df.columns if c not in DECODED_FIELDS]
    message = F.col(text)
    listed = df.select(*passthrough, F.try_parse_json(F.concat(F.lit("["), message, F.lit("]"))).alias("_list"))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), message, F.lit("}")))
    alone = F.try_variant_get("_list", "$[1]", "variant").isNull() & F.when(
        F.contains(message, F.lit("]")), in_object.isNotNull()
    ).otherwise(True)
    parsed = listed.select(*passthrough, F.when(alone, F.try_variant_get("_list", "$[0]", "map<string,variant>")).alias("_fields"))
    values = {name: F.try_element_at("_fields", F.lit(name)) for name in CHAT_FIELDS}
    fields = parsed.select(
        *passthrough,
        F.map_keys("_fields").alias("_names"),
        *[F.try_variant_get(value, "$", "string").alias(name) for name, value in values.items()],
        *[F.schema_of_variant(values[name]).alias(f"_{name}_kind") for name in ("answer", "timestamp")],
    )
    is_number = _is_number(F.col("_timestamp_kind"))
    # Only the legacy rule and rejects tell 1.0 from 1; a DOUBLE may have been rounded.
    as_written = is_number & (F.lit(timestamp_rule == "legacy") | (F.col("_timestamp_kind") == "DOUBLE"))
    given = F.when(as_written, written_number(message, "timestamp", F.col("timestamp"))).when(
        is_number | (F.col("_timestamp_kind") == "STRING"), F.col("timestamp")
    )
    answer = F.when(_is_number(F.col("_answer_kind")), written_number(message, "answer", F.col("answer"))).otherwise(F.col("answer"))
    texts = fields.select(
        *passthrough, "_names", "question", answer.alias("answer"), is_number.alias("_is_number"), given.alias("_given")
    )
    to_ms = legacy_timestamp_ms if timestamp_rule == "legacy" else lenient_timestamp_ms
    timed = texts.select("*", to_ms(F.col("_is_number"), F.col("_given")).alias("timestamp"))
    unknown = F.size(F.array_except("_names", F.array(*map(F.lit, CHAT_FIELDS)))) > 0
    reason = (
        F.when(F.col("_names").isNull(), F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(F.col("timestamp").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("answer").isNull(), F.lit(NULL_ANSWER))
    )
    rejected = F.when(
        F.col("timestamp").isNull(),
        F.when(F.col("_is_number"), written_number(message, "timestamp", F.col("_given"))).otherwise(F.col("_given")),
    )
    out_cols = [*passthrough, "question", "answer", "timestamp", "reason", "rejected_timestamp"]
    decoded = timed.withColumns({"reason": reason, "rejected_timestamp": rejected}).select(*out_cols)
    return decoded.select(F.inline(F.array(F.struct(*out_cols))))


def encode_chat_json(question: Column, answer: Column, timestamp_ms: Column) -> Column:
    """Compact JSON of a chat record: ``{"question":…,"answer":…,"timestamp":…}``.

    Fields keep this order, nulls are written as ``null``, the timestamp is an
    integer and non-ASCII text is written as is.
    """
    return F.to_json(
        F.struct(
            question.cast("string").alias("question"),
            answer.cast("string").alias("answer"),
            timestamp_ms.cast("bigint").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
