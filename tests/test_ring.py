"""Consistent-hash ring: placement rules, membership changes, balance and plan shape."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ringtide.functions.tokens import murmur_token
from ringtide.operators.ring import (
    RingHash,
    apply_changes,
    assign,
    build_ring,
    locate,
    moved_intervals,
    plain_label,
    ring_intervals,
)

# The demo cluster: ten nodes 192.168.1.<i> named node<i>, joined in order.
DEMO_NODES = [(i, f"192.168.1.{i}", f"node{i}") for i in range(1, 11)]
NODE_SCHEMA = "node_seq bigint, ip string, name string"


def _demo(spark):
    nodes = spark.createDataFrame(DEMO_NODES, NODE_SCHEMA)
    keys = spark.range(5000).select(F.concat(F.lit("key-"), F.col("id").cast("string")).alias("key"))
    return nodes, keys


def _placed_counts(spark, kind, ring):
    nodes, keys = _demo(spark)
    rh = RingHash(kind)
    placed = assign(keys, rh.token(F.col("key")), ring, rh)
    counts = {r["ip"]: r["count"] for r in placed.groupBy("ip").count().collect()}
    return [counts.get(f"192.168.1.{i}", 0) for i in range(1, 11)], placed


def test_demo_cluster_placement_murmur_and_md5(spark):
    nodes, _ = _demo(spark)
    expected = {
        "murmur": [581, 540, 468, 555, 383, 443, 519, 454, 598, 459],
        "md5": [420, 516, 421, 558, 559, 605, 432, 515, 416, 558],
    }
    first_keys = {"murmur": ["6", "3", "6"], "md5": ["4", "2", "4"]}
    for kind in ("murmur", "md5"):
        ring = build_ring(nodes, RingHash(kind))
        assert ring.count() == 1000
        counts, placed = _placed_counts(spark, kind, ring)
        assert counts == expected[kind]
        owners = {r["key"]: r["name"] for r in placed.where(F.col("key").isin("key-0", "key-1", "key-2")).collect()}
        assert [owners[f"key-{i}"][4:] for i in range(3)] == first_keys[kind]


def test_demo_cluster_moves(spark):
    nodes, keys = _demo(spark)
    added = spark.createDataFrame([(1, "add", "192.168.1.11", "node11")], "change_seq bigint, action string, ip string, name string")
    removed = spark.createDataFrame([(1, "remove", "192.168.1.3", "node3")], "change_seq bigint, action string, ip string, name string")
    for kind, n_add, n_remove in (("murmur", 393, 468), ("md5", 422, 421)):
        rh = RingHash(kind)
        base = build_ring(nodes, rh)
        for change, n, side, node in ((added, n_add, "new_ip", "192.168.1.11"), (removed, n_remove, "old_ip", "192.168.1.3")):
            moved = moved_intervals(base, apply_changes(nodes, change, rh), rh)
            rows = locate(keys, rh.token(F.col("key")), moved, rh, "inner").collect()
            assert len(rows) == n
            assert {r[side] for r in rows} == {node}


def test_wrap_and_boundaries(spark):
    rh = RingHash("murmur")
    ring = spark.createDataFrame([(-10, "A", "a"), (0, "B", "b"), (10, "C", "c")], "token bigint, ip string, name string")
    probes = spark.createDataFrame([(t,) for t in (-11, -10, -9, 0, 10, 11, None)], "t bigint")
    got = {r["t"]: r["ip"] for r in locate(probes, F.col("t"), ring_intervals(ring, rh, ["ip"]), rh).collect()}
    assert got == {-11: "A", -10: "A", -9: "B", 0: "B", 10: "C", 11: "A", None: None}


def test_empty_ring_and_zero_replicas_keep_rows(spark):
    nodes, keys = _demo(spark)
    for ring in (build_ring(nodes.limit(0), RingHash()), build_ring(nodes, RingHash(), replicas=0)):
        placed = assign(keys, RingHash().token(F.col("key")), ring, RingHash())
        assert placed.count() == 5000 and placed.where(F.col("ip").isNotNull()).count() == 0


def test_same_node_twice_leaves_ring_unchanged(spark):
    nodes, _ = _demo(spark)
    again = spark.createDataFrame([(1, "add", "192.168.1.4", "node4")], "change_seq bigint, action string, ip string, name string")
    rh = RingHash()
    before = sorted(map(tuple, build_ring(nodes, rh).collect()))
    after = sorted(map(tuple, apply_changes(nodes, again, rh).collect()))
    assert before == after


def test_plain_label_collisions(spark):
    two = spark.createDataFrame([(1, "10.0.0.1", "node1"), (2, "10.0.0.11", "node11")], NODE_SCHEMA)
    rh = RingHash()
    ring = build_ring(two, rh, label=plain_label)
    assert ring.count() == 190
    assert ring.where(F.col("name") == "node11").count() == 100
    removal = spark.createDataFrame([(1, "remove", "10.0.0.11", "node11")], "change_seq bigint, action string, ip string, name string")
    assert apply_changes(two, removal, rh, label=plain_label).count() == 90


def test_assignment_matches_binary_search(spark, sf_mid):
    from ringtide.plans import sharding

    ring = sorted((r.token, r.ip) for r in sharding.ring_build_murmur(spark, sf_mid).collect())
    tokens = [t for t, _ in ring]
    for r in sharding.shard_assign_murmur(spark, sf_mid).collect():
        if r.token is None:
            assert r.ip is None
        else:
            assert r.ip == ring[bisect.bisect_left(tokens, r.token) % len(ring)][1]


def test_change_log_moves_only_between_consecutive_rings(spark, sf_mid):
    from ringtide.plans import sharding

    moves = sharding.shard_moves_per_change(spark, sf_mid)
    assert moves.where(F.col("old_ip").eqNullSafe(F.col("new_ip"))).count() == 0
    assert moves.groupBy("change_seq", "key_id").count().where("count > 1").count() == 0
    total = sharding.shard_move_matrix(spark, sf_mid).agg(F.sum("n_rows")).first()[0]
    assert total == moves.count()


def test_shares_sum_to_one_and_probe_estimates_them(spark, sf_mid):
    from ringtide.plans import sharding

    shares = {r.ip: r.share for r in sharding.ring_ownership_share(spark, sf_mid).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-9
    probes = sharding.ring_balance_probe(spark, sf_mid).collect()
    assert sum(r.n_probe for r in probes) == 1_000_000
    for r in probes:
        if shares[r.ip] > 0:
            assert abs(r.est_share - shares[r.ip]) <= 0.1 * shares[r.ip]


def test_loads_sum_to_placed_rows(spark, sf_mid):
    from ringtide.plans import sharding

    keys = spark.read.parquet(f"{sf_mid}/shard_keys.parquet")
    assert sharding.shard_load_murmur(spark, sf_mid).agg(F.sum("n_rows")).first()[0] == keys.where(
        F.col("record_key").isNotNull()
    ).count()


def test_export_folders_hold_their_node_rows(spark, sf_mid):
    from ringtide.plans import sharding

    exported = {(r.key_id, r.ip) for r in sharding.shard_export(spark, sf_mid).collect()}
    placed = {(r.key_id, r.ip) for r in sharding.shard_assign_murmur(spark, sf_mid).collect() if r.ip is not None}
    assert exported == placed


def test_lookup_is_a_broadcast_hash_join(spark, sf_small):
    from ringtide.plans import sharding

    plan = sharding.shard_assign_murmur(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_differences_of_large_rings_take_one_pass(spark):
    ring = spark.range(100_000).select((F.col("id") * 1_000_003).alias("token"), F.concat(F.lit("ip"), F.col("id") % 1000).alias("ip"))
    smaller = ring.where("ip != 'ip7'")
    moved = moved_intervals(ring, smaller, RingHash("murmur"))
    assert {r.old_ip for r in moved.select("old_ip").distinct().collect()} == {"ip7"}


def test_key_that_is_not_text_has_a_token(spark):
    keys = spark.createDataFrame([(bytearray(b"\xff\xfe"),), (bytearray(b"key:1"),), (None,)], "key binary")
    tokens = [r[0] for r in keys.select(murmur_token(F.col("key"))).collect()]
    assert tokens[0] is not None and tokens[2] is None
    assert tokens[1] == keys.select(murmur_token(F.lit("key:1"))).first()[0]
