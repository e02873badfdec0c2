"""The temporal ring against a ring kept as a plain dictionary."""

from __future__ import annotations

import bisect
import random

import pytest
from ringtide.operators.ring import RingHash, build_ring
from ringtide.plans.sharding import failure_takeovers

NODES = "node_seq bigint, ip string, name string"
CHANGES = "change_seq bigint, action string, ip string, name string"


def token_lists(spark, members: list[tuple[str, str]], ring_hash: RingHash) -> dict:
    nodes = spark.createDataFrame([(i, *m) for i, m in enumerate(members)], NODES)
    found = {m: [] for m in members}
    for row in build_ring(nodes, ring_hash).collect():
        found[row.ip, row.name].append(row.token)
    return found


def versions_of(ring: dict, changes: list[tuple], tokens: dict) -> list[dict]:
    rings = [dict(ring)]
    for _, action, ip, name in changes:
        for token in tokens[ip, name]:
            if action == "add":
                ring[token] = ip
            else:
                ring.pop(token, None)
        rings.append(dict(ring))
    return rings


def owner(ring: dict, token: int) -> str | None:
    points = sorted(ring)
    return ring[points[bisect.bisect_left(points, token) % len(points)]] if points else None


def test_takeovers_skip_the_failed_node(spark):
    points = [(1, "a"), (2, "b"), (3, "b"), (4, "a"), (5, "a")]
    found = failure_takeovers(spark.createDataFrame(points, "token bigint, ip string")).orderBy("token")
    assert [r.takeover_ip for r in found.collect()] == ["b", "a", "a", "b", "b"]
    alone = failure_takeovers(spark.createDataFrame(points[3:], "token bigint, ip string"))
    assert {r.takeover_ip for r in alone.collect()} == {None}
