"""Consistent-hash ring with virtual nodes, as DataFrames.

The ring is a small table ``(token, ip, name)``: each node puts ``replicas``
virtual-node tokens, ``hash(label + i)`` for ``i`` in ``0 .. replicas - 1``. A
token put again is owned by whoever put it last, and removing a node deletes its
label tokens whoever owns them then. A key goes to the owner of the smallest
token at or above the key's token, wrapping to the smallest token of all.

Placing a large table on the ring is a range lookup. Rather than a nested-loop
join, the ring becomes inclusive token intervals ``[lo, hi]`` that cover the
whole hash range; each interval is copied to the fixed-width token buckets it
touches, and rows join on bucket equality plus ``token BETWEEN lo AND hi``. The
interval table is bounded by the ring size (nodes x replicas), is measured
before it is broadcast, and falls back to a shuffle join above the limit.

Membership changes are handled the same way: the hash intervals whose owner
differs between two ring versions are computed on the (small) rings, and only
rows that fall into those intervals are returned as moves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtide.functions.tokens import HASHES
from ringtide.operators.common import BROADCAST_MAX_BYTES, checked_broadcast

DEFAULT_REPLICAS = 100
NODE_COLS = ["ip", "name"]


def node_label(ip: Column, name: Column) -> Column:
    """The default virtual-node label prefix: ``Node(ip=<ip>, name=<name>)``."""
    return F.concat(F.lit("Node(ip="), ip, F.lit(", name="), name, F.lit(")"))


def plain_label(ip: Column, name: Column) -> Column:
    """Plain labels: the node name alone (so ``node1`` + ``10`` equals ``node11`` + ``0``)."""
    return name


class RingHash:
    """A token function together with its value range and bit width."""

    def __init__(self, kind: str = "murmur"):
        fn, (lo, hi) = HASHES[kind]
        self.kind = kind
        self.token: Callable[[Column], Column] = fn
        self.min_token = lo
        self.max_token = hi
        self.width = 64 if kind == "murmur" else 32

    def bucket(self, token: Column, bits: int) -> Column:
        """Monotone bucket of a token: its top ``bits`` bits."""
        return F.shiftright(token, self.width - bits)


def virtual_nodes(
    nodes: DataFrame,
    ring_hash: RingHash,
    replicas: int = DEFAULT_REPLICAS,
    label: Callable[[Column, Column], Column] = node_label,
) -> DataFrame:
    """One row per node row and replica: the node's columns, ``replica`` and ``token``."""
    if replicas <= 0:
        replica_ids = F.array().cast("array<int>")
    else:
        replica_ids = F.sequence(F.lit(0), F.lit(replicas - 1))
    with_replica = nodes.select("*", F.explode(replica_ids).alias("replica"))
    label_text = F.concat(label(F.col("ip"), F.col("name")), F.col("replica").cast("string"))
    return with_replica.withColumn("token", ring_hash.token(label_text))


def build_ring(
    nodes: DataFrame,
    ring_hash: RingHash,
    replicas: int = DEFAULT_REPLICAS,
    label: Callable[[Column, Column], Column] = node_label,
) -> DataFrame:
    """The ring after adding ``nodes`` in ``node_seq`` order: (token, ip, name)."""
    vnodes = virtual_nodes(nodes.select("node_seq", *NODE_COLS), ring_hash, replicas, label)
    return (
        vnodes.groupBy("token")
        .agg(F.max_by(F.struct(*NODE_COLS), F.col("node_seq")).alias("owner"))
        .select("token", "owner.ip", "owner.name")
    )


def ring_events(
    nodes: DataFrame,
    changes: DataFrame | None,
    ring_hash: RingHash,
    replicas: int = DEFAULT_REPLICAS,
    label: Callable[[Column, Column], Column] = node_label,
    version_by: str = "change_seq",
) -> DataFrame:
    """Token puts and deletes in the order they apply: (token, version, event_order, action, ip, name).

    The initial nodes are version 0 (ordered by ``node_seq``); change ``k`` of the
    change log (dense rank of ``version_by``) is version ``k``. Changes always apply
    in ``change_seq`` order.
    """
    puts = nodes.select(
        F.lit(0).cast("bigint").alias("version"),
        F.struct(F.lit(0).alias("phase"), F.col("node_seq").cast("bigint").alias("seq")).alias("event_order"),
        F.lit("add").alias("action"),
        *NODE_COLS,
    )
    events = puts
    if changes is not None:
        numbered = changes.select(
            F.dense_rank().over(Window.orderBy(version_by)).cast("bigint").alias("version"),
            F.struct(F.lit(1).alias("phase"), F.col("change_seq").cast("bigint").alias("seq")).alias("event_order"),
            F.lower(F.trim("action")).alias("action"),
            *NODE_COLS,
        )
        events = puts.unionByName(numbered)
    return virtual_nodes(events, ring_hash, replicas, label).drop("replica")


def ring_from_events(events: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """Apply events: per token the last event wins; a last ``remove`` leaves no token."""
    part_cols = part_cols or []
    last = (
        events.groupBy(*part_cols, "token")
        .agg(F.max_by(F.struct("action", *NODE_COLS), F.col("event_order")).alias("last"))
    )
    return last.where(F.col("last.action") == "add").select(*part_cols, "token", "last.ip", "last.name")


def apply_changes(
    nodes: DataFrame,
    changes: DataFrame,
    ring_hash: RingHash,
    replicas: int = DEFAULT_REPLICAS,
    label: Callable[[Column, Column], Column] = node_label,
) -> DataFrame:
    """The ring after the initial nodes and then every change in ``change_seq`` order."""
    return ring_from_events(ring_events(nodes, changes, ring_hash, replicas, label))


def ring_intervals(
    points: DataFrame,
    ring_hash: RingHash,
    owner_cols: list[str],
    part_cols: list[str] | None = None,
) -> DataFrame:
    """Inclusive token intervals covering the hash range: (part..., lo, hi, owner_cols...).

    ``points`` has one row per (part, token). Each token owns ``(previous
    token, token]``; the smallest owns from the range's minimum and everything
    above the largest token (the wrap).
    """
    part_cols = part_cols or []
    by_token = Window.partitionBy(*part_cols).orderBy("token")
    whole = by_token.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    owners = F.struct(*[F.col(c).alias(c) for c in owner_cols])
    framed = points.select(
        *part_cols,
        "token",
        owners.alias("own"),
        F.lag("token").over(by_token).alias("prev"),
        F.first(owners).over(whole).alias("wrap_own"),
        F.max("token").over(Window.partitionBy(*part_cols)).alias("top"),
    )
    main = F.struct(
        F.coalesce(F.col("prev") + F.lit(1), F.lit(ring_hash.min_token).cast("bigint")).alias("lo"),
        F.col("token").alias("hi"),
        F.col("own").alias("o"),
    )
    wrap = F.struct(
        (F.col("token") + F.lit(1)).alias("lo"),
        F.lit(ring_hash.max_token).cast("bigint").alias("hi"),
        F.col("wrap_own").alias("o"),
    )
    has_wrap = (F.col("token") == F.col("top")) & (F.col("token") < F.lit(ring_hash.max_token))
    pieces = F.when(has_wrap, F.array(main, wrap)).otherwise(F.array(main))
    return framed.select(*part_cols, F.explode(pieces).alias("iv")).select(
        *part_cols, "iv.lo", "iv.hi", *[F.col(f"iv.o.{c}").alias(c) for c in owner_cols]
    )


def _bucket_bits(n_intervals: int, width: int) -> int:
    return max(1, min(width - 1, 20, math.ceil(math.log2(max(n_intervals, 1))) + 1))


def locate(
    rows: DataFrame,
    token: Column,
    intervals: DataFrame,
    ring_hash: RingHash,
    how: str = "left",
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    at: Column | None = None,
) -> DataFrame:
    """Join each row to the interval(s) containing its token (bucketed range join).

    ``intervals`` has ``lo``, ``hi`` and payload columns. Its size is checked once it
    is spread over the buckets: within ``max_broadcast_bytes`` it is broadcast, above
    that the join is a shuffle join on the bucket. With ``at``, the time of each row, an
    interval only holds from its ``from_ts`` to before its ``to_ts``; null means always.
    A null token matches nothing.
    """
    intervals = intervals.checkpoint()
    n = intervals.count()  # bounded by the ring size: nodes x replicas
    bits = _bucket_bits(n, ring_hash.width)
    lookup = intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(ring_hash.bucket(F.col("lo"), bits), ring_hash.bucket(F.col("hi"), bits))),
    ).withColumnsRenamed({"lo": "_lo", "hi": "_hi"})
    lookup = checked_broadcast(lookup, max_broadcast_bytes, materialized=True)
    keyed = rows.withColumn("_token", token).withColumn("_row_bucket", ring_hash.bucket(F.col("_token"), bits))
    cond = (F.col("_row_bucket") == F.col("_bucket")) & F.col("_token").between(F.col("_lo"), F.col("_hi"))
    if at is not None:
        keyed = keyed.withColumn("_at", at)
        cond &= (F.col("from_ts").isNull() | (F.col("_at") >= F.col("from_ts"))) & (F.col("to_ts").isNull() | (F.col("_at") < F.col("to_ts")))
    dropped = ["_row_bucket", "_bucket", "_lo", "_hi", "_token", *(["_at", "from_ts", "to_ts"] if at is not None else [])]
    return keyed.join(lookup, cond, how).drop(*dropped)


def assign(rows: DataFrame, token: Column, ring: DataFrame, ring_hash: RingHash) -> DataFrame:
    """``rows`` plus the ``ip`` and ``name`` of the node each row's token lands on."""
    intervals = ring_intervals(ring, ring_hash, NODE_COLS)
    return locate(rows, token, intervals, ring_hash, "left")


def moved_intervals(
    ring_a: DataFrame,
    ring_b: DataFrame,
    ring_hash: RingHash,
    part_cols: list[str] | None = None,
) -> DataFrame:
    """Hash intervals whose owner ip differs between ring A and ring B.

    Both rings are (part..., token, ip, name). Returns (part..., lo, hi, old_ip,
    new_ip); an empty ring side gives null ips.
    """
    part_cols = part_cols or []
    a = ring_a.select(*part_cols, "token", F.col("ip").alias("a_ip"), F.lit(None).cast("string").alias("b_ip"),
                      F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
    b = ring_b.select(*part_cols, "token", F.lit(None).cast("string").alias("a_ip"), F.col("ip").alias("b_ip"),
                      F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    points = (
        a.unionByName(b)
        .groupBy(*part_cols, "token")
        .agg(
            F.max("a_ip").alias("a_ip"),
            F.max("b_ip").alias("b_ip"),
            F.max("in_a").alias("in_a"),
            F.max("in_b").alias("in_b"),
        )
    )
    # The next owner is the last one seen from the highest token down, which takes one pass;
    # above the highest token of a ring, its lowest one owns.
    down = Window.partitionBy(*part_cols).orderBy(F.col("token").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*part_cols)

    def next_owner(ip_col: str, present: str) -> Column:
        tagged = F.when(F.col(present), F.struct(F.col(ip_col).alias("ip")))
        lowest = F.min(F.when(F.col(present), F.struct("token", F.col(ip_col).alias("ip")))).over(whole)
        return F.coalesce(F.last(tagged, ignorenulls=True).over(down)["ip"], lowest["ip"])

    owned = points.select(
        *part_cols,
        "token",
        next_owner("a_ip", "in_a").alias("old_ip"),
        next_owner("b_ip", "in_b").alias("new_ip"),
    )
    intervals = ring_intervals(owned, ring_hash, ["old_ip", "new_ip"], part_cols)
    return intervals.where(~F.col("old_ip").eqNullSafe(F.col("new_ip")))


def node_ips(nodes: DataFrame) -> DataFrame:
    return nodes.select("ip").distinct()


def load_per_node(placed: DataFrame, ips: DataFrame, count_name: str = "n_rows") -> DataFrame:
    """Rows per node ip, every ip of ``ips`` included (0 when empty); unplaced rows are not counted."""
    counts = placed.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias(count_name))
    return ips.join(counts, "ip", "left").select(
        "ip", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )
