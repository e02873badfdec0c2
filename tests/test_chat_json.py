"""Chat message validation, timestamp rules and the compact JSON encoding."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ringtide.functions.chat_json import decode_chat_json, encode_chat_json, packed_to_epoch_ms
from ringtide.operators.decode import accepted_or_fail

# Messages below are made up for the test.
CASES = [
    ('{"question":"q","answer":"answer-1","timestamp":1000}', ("q", "answer-1", 1000, None)),
    ('{"answer":"a","timestamp":"1000"}', (None, "a", 1000, None)),
    ('{"answer":7,"timestamp":1000.9}', (None, "7", 1000, None)),
    ('{"answer":"a","timestamp":-1000.9}', (None, "a", -1000, None)),
    ('{ "timestamp" : 5,\n  "answer" : "x",\n  "question" : "y" }', ("y", "x", 5, None)),
    ('{"question":"\\u4f1a","answer":"a","timestamp":1}', ("会", "a", 1, None)),
    ('{"question":"  lead","answer":" answer-3 ","timestamp":1}', ("  lead", " answer-3 ", 1, None)),
    ('{"answer":"a","timestamp":1,"x":1}', (None, None, None, "unknown_field")),
    ('{"answer":"a","timestamp":1,"channel":"web"}', (None, None, None, "unknown_field")),
    ('{"question":"q","timestamp":1}', (None, None, None, "null_answer")),
    ('{"question":"q","answer":null,"timestamp":1}', (None, None, None, "null_answer")),
    ('{"answer":"a"}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":null}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":"10.5"}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":"soon"}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":true}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":20240304053313033}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":253402300800000}', (None, None, None, "bad_timestamp")),
    ('{"answer":"a","timestamp":253402300799999}', (None, "a", 253402300799999, None)),
    ('{"answer":null,"timestamp":null,"x":1}', (None, None, None, "unknown_field")),
    ('{"answer":null,"timestamp":null}', (None, None, None, "bad_timestamp")),
    ('{oops', (None, None, None, "malformed")),
    ('null', (None, None, None, "malformed")),
    ('[1,2]', (None, None, None, "malformed")),
    ('', (None, None, None, "malformed")),
    (None, (None, None, None, "malformed")),
    ('{"question":"q","answer":"a","timest', (None, None, None, "malformed")),
    ('{"answer":"a","timestamp":1} xyz', (None, None, None, "malformed")),
    ('{"answer":"a","timestamp":1}{"answer":"a","timestamp":1}', (None, None, None, "malformed")),
    ('{"answer":"a","timestamp":1},{"answer":"a","timestamp":1}', (None, None, None, "malformed")),
    ('{"answer":"a","timestamp":1}]', (None, None, None, "malformed")),
    ('{"answer":"a","timestamp":1}}', (None, None, None, "malformed")),
    ("{'answer':'a','timestamp':1}", (None, None, None, "malformed")),
    ('{"answer":"a\tb","timestamp":1}', (None, None, None, "malformed")),
    ('{"answer":"a\nb","timestamp":1}', (None, None, None, "malformed")),
    ('{"answer":"a","timestamp":1709512345678.9999999}', (None, "a", 1709512345678, None)),
    ('{"answer":1.10,"timestamp":1}', (None, "1.10", 1, None)),
    ('{"answer":1E3,"timestamp":1}', (None, "1E3", 1, None)),
    ('{"question":{"answer":5},"answer":"x","timestamp":1}', ('{"answer":5}', "x", 1, None)),
    ('{"question":{"answer":5},"timestamp":1}', (None, None, None, "null_answer")),
    ('{"question":{"answer":5.0},"answer":5.00,"timestamp":1}', ('{"answer":5}', "5.00", 1, None)),
    ('{"answer":5.00,"question":{"answer":5.0},"timestamp":1}', ('{"answer":5}', "5.00", 1, None)),
    ('{"answer":"a","timestamp":1709512345678.9999999999999999999}', (None, "a", 1709512345678, None)),
    ('{"answer":"a","timestamp":1709512345678.99999999999999999999999999999999}', (None, "a", 1709512345678, None)),
    ('{"answer":"a","timestamp":1.7095123456789e12}', (None, "a", 1709512345678, None)),
    ('{"answer":"a","timestamp":-0.5}', (None, "a", 0, None)),
    ('{"answer":"a]","timestamp":1}', (None, "a]", 1, None)),
    ('{"answer":"a","timestamp":1}],[{"answer":"a","timestamp":1}', (None, None, None, "malformed")),
]


def _decode(spark, texts, rule="lenient"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    decoded = decode_chat_json(df, "v", rule).orderBy("i")
    return [tuple(r) for r in decoded.select("question", "answer", "timestamp", "reason").collect()]


def test_topic_rules(spark):
    got = _decode(spark, [c[0] for c in CASES])
    for (text, want), row in zip(CASES, got):
        if want[3] is None:
            assert row == want, text
        else:
            assert row[3] == want[3], text


def test_strict_reader_fails_on_the_first_bad_message(spark):
    df = spark.createDataFrame([('{"answer":"a","timestamp":1}',), ("{oops",)], "v string")
    assert accepted_or_fail(decode_chat_json(df.limit(1), "v")).count() == 1
    with pytest.raises(Exception, match="invalid chat message: malformed"):
        accepted_or_fail(decode_chat_json(df, "v")).collect()


def test_legacy_timestamp_rule(spark):
    texts = [
        '{"answer":"a","timestamp":20240304053313033}',
        '{"answer":"a","timestamp":1709558613362}',
        '{"answer":"a","timestamp":20240304131311}',
        '{"answer":"a","timestamp":20240399052800028}',
        '{"answer":"a","timestamp":"1709558613362"}',
        '{"answer":"a","timestamp":1709558613362.5}',
        '{"answer":"a","timestamp":1709558613362.0}',
        '{"answer":"a","timestamp":20240304053313033.0}',
    ]
    got = [(r[2], r[3]) for r in _decode(spark, texts, "legacy")]
    assert got == [
        (1709530393000, None),
        (1709558613362, None),
        *[(None, "bad_timestamp")] * 6,
    ]


def test_rejected_timestamps_are_kept_as_written(spark):
    given = ['20240304053313033', '"20240304053313033"', "20240304053313033.0", "true", "17"]
    df = spark.createDataFrame([(i, f'{{"answer":"a","timestamp":{ts}}}') for i, ts in enumerate(given)], "i int, v string")
    kept = [r[0] for r in decode_chat_json(df, "v").orderBy("i").select("rejected_timestamp").collect()]
    assert kept == ["20240304053313033", "20240304053313033", "20240304053313033.0", None, None]


def test_packed_time_in_utc(spark):
    df = spark.createDataFrame([("20220620174105041",), ("20240230000000000",), ("123",)], "p string")
    got = [r[0] for r in df.select(packed_to_epoch_ms(F.col("p"))).collect()]
    assert got == [1655746865000, None, None]


@pytest.mark.parametrize(
    "question,answer,ts",
    [
        ("plain", "answer-1", 1),
        (None, "answer-2", 2),
        ('quote " and back\\slash', "ans", 3),
        ("tab\tnew\nline", "热门问题", 4),
        ("émoji 🎉", "Ａｎｓｗｅｒ-1", 1709510603416),
    ],
)
def test_encode_is_compact_and_round_trips(spark, question, answer, ts):
    df = spark.createDataFrame([(question, answer, ts)], "q string, a string, t bigint")
    text = df.select(encode_chat_json(F.col("q"), F.col("a"), F.col("t"))).first()[0]
    assert text == json.dumps({"question": question, "answer": answer, "timestamp": ts}, ensure_ascii=False, separators=(",", ":"))
    back = _decode(spark, [text])[0]
    assert back == (question, answer, ts, None)
