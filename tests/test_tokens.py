"""Ring token functions: published vectors, batch consistency and nulls."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringtide.functions.tokens import md5_token, murmur64a, murmur_token

# (key, MD5 token, Murmur token)
VECTORS = [
    ("", 3649838548, 8371356515094919947),
    ("a", 3111502092, 7990182172224381693),
    ("abc", 2555380112, -5243867982309721058),
    ("answer-", 2534833998, -6933250827718519570),
    ("answer-0", 2944744713, 2777852597762222696),
    ("question-0", 2656654137, -96420136707416309),
    ("热门问题", 1180495875, -605484184828019702),
    ("Node(ip=192.168.1.1, name=node1)0", 2015106653, 1439627955977692151),
]


def test_vectors_in_spark(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in VECTORS] + [(None,)], "k string")
    rows = df.select("k", md5_token(F.col("k")).alias("md5"), murmur_token(F.col("k")).alias("mm")).collect()
    got = {r["k"]: (r["md5"], r["mm"]) for r in rows}
    for key, md5, mm in VECTORS:
        assert got[key] == (md5, mm), key
    assert got[None] == (None, None)


def _md5_reference(text: str) -> int:
    return int.from_bytes(hashlib.md5(text.encode("utf-8")).digest()[:4], "little")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=40))
def test_murmur_batch_equals_one_at_a_time(keys):
    encoded = [k.encode("utf-8") for k in keys]
    together = list(murmur64a(encoded))
    alone = [int(murmur64a([e])[0]) for e in encoded]
    assert together == alone


def test_md5_token_matches_hashlib(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("text").limit(300)
    rows = docs.select("text", md5_token(F.col("text")).alias("t")).collect()
    assert rows and all(r["t"] == _md5_reference(r["text"]) for r in rows)


def _murmur_reference(data: bytes, seed: int = 0x1234ABCD) -> int:
    """A plain, one-key-at-a-time MurmurHash64A, as the reference for the vectorised one."""
    mask = (1 << 64) - 1
    m, r = 0xC6A4A7935BD1E995, 47
    h = (seed ^ (len(data) * m)) & mask
    body = len(data) - len(data) % 8
    for i in range(0, body, 8):
        k = int.from_bytes(data[i : i + 8], "little")
        k = (k * m) & mask
        k ^= k >> r
        k = (k * m) & mask
        h ^= k
        h = (h * m) & mask
    tail = data[body:]
    if tail:
        h ^= int.from_bytes(tail, "little")
        h = (h * m) & mask
    h ^= h >> r
    h = (h * m) & mask
    h ^= h >> r
    return h - (1 << 64) if h >= 1 << 63 else h


def test_murmur_on_long_multibyte_text(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("text").limit(300)
    rows = docs.select("text", murmur_token(F.col("text")).alias("t")).collect()
    assert rows and all(r["t"] == _murmur_reference(r["text"].encode("utf-8")) for r in rows)
