"""Sharding jobs: build the ring, place tables on it, report load and plan rebalancing.

Inputs: ``ring_nodes`` (node_seq, ip, name), ``ring_changes`` (change_seq,
change_ts, action, ip, name) and the tables to place (``shard_keys``,
``chat_messages``). Defaults: 100 virtual nodes per node, labels
``Node(ip=<ip>, name=<name>)<i>``, 64-bit Murmur tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtide.operators.ring import (
    DEFAULT_REPLICAS,
    RingHash,
    apply_changes,
    assign,
    build_ring,
    load_per_node,
    locate,
    moved_intervals,
    node_ips,
    plain_label,
    ring_intervals,
    virtual_nodes,
)
from ringtide.operators.ring_history import handovers, temporal_ring
from ringtide.session import run_dir, use_utc
from ringtide.sources.tables import read_table

PROBE_KEYS = 1_000_000


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "ring_nodes").select("node_seq", "ip", "name")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ring_changes").select("change_seq", "action", "ip", "name")


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_keys")


def ring_build(spark: SparkSession, tables_dir: str, kind: str = "murmur") -> DataFrame:
    """The ring of ``ring_nodes``: one row per distinct token with its owner's ip and name."""
    return build_ring(_nodes(spark, tables_dir), RingHash(kind))


def ring_build_murmur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ring_build(spark, tables_dir, "murmur")


def ring_build_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ring_build(spark, tables_dir, "md5")


def key_tokens(spark: SparkSession, tables_dir: str, kind: str = "murmur") -> DataFrame:
    """Every record key's ring position."""
    ring_hash = RingHash(kind)
    return _keys(spark, tables_dir).select("key_id", ring_hash.token(F.col("record_key")).alias("token"))


def key_tokens_murmur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_tokens(spark, tables_dir, "murmur")


def key_tokens_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_tokens(spark, tables_dir, "md5")


def placed_keys(spark: SparkSession, tables_dir: str, kind: str = "murmur", ring: DataFrame | None = None) -> DataFrame:
    ring_hash = RingHash(kind)
    if ring is None:
        ring = build_ring(_nodes(spark, tables_dir), ring_hash)
    keys = _keys(spark, tables_dir).withColumn("token", ring_hash.token(F.col("record_key")))
    return assign(keys, F.col("token"), ring, ring_hash)


def shard_assign(spark: SparkSession, tables_dir: str, kind: str = "murmur") -> DataFrame:
    """Every record with its token and the node it is placed on."""
    return placed_keys(spark, tables_dir, kind).select("key_id", "record_key", "token", "ip", "name")


def shard_assign_murmur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_assign(spark, tables_dir, "murmur")


def shard_assign_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_assign(spark, tables_dir, "md5")


def shard_load(spark: SparkSession, tables_dir: str, kind: str = "murmur") -> DataFrame:
    """Rows per node of ``ring_nodes`` (0 for empty nodes); null keys are not counted."""
    placed = placed_keys(spark, tables_dir, kind)
    return load_per_node(placed, node_ips(_nodes(spark, tables_dir)))


def shard_load_murmur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_load(spark, tables_dir, "murmur")


def shard_load_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_load(spark, tables_dir, "md5")


def _moves_between(spark, tables_dir, kind, ring_a, ring_b) -> DataFrame:
    ring_hash = RingHash(kind)
    moved = moved_intervals(ring_a, ring_b, ring_hash)
    keys = _keys(spark, tables_dir).select("key_id", "record_key")
    placed = locate(keys, ring_hash.token(F.col("record_key")), moved, ring_hash, "inner")
    return placed.select("key_id", "record_key", "old_ip", "new_ip")


def shard_moves_for_change(spark: SparkSession, tables_dir: str, change_seq: int, kind: str = "murmur") -> DataFrame:
    """Records that change node when one logged change is applied to the ``ring_nodes`` ring."""
    ring_hash = RingHash(kind)
    nodes = _nodes(spark, tables_dir)
    before = build_ring(nodes, ring_hash)
    after = apply_changes(nodes, _changes(spark, tables_dir).where(F.col("change_seq") == change_seq), ring_hash)
    return _moves_between(spark, tables_dir, kind, before, after)


def shard_moves_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale out on the Murmur ring: records moved by change 1 (an added node)."""
    return shard_moves_for_change(spark, tables_dir, 1, "murmur")


def shard_moves_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale in on the Murmur ring: records moved by change 2 (a removed node)."""
    return shard_moves_for_change(spark, tables_dir, 2, "murmur")


def shard_moves_add_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_moves_for_change(spark, tables_dir, 1, "md5")


def shard_moves_remove_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_moves_for_change(spark, tables_dir, 2, "md5")


def ring_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Murmur ring after replaying the whole change log."""
    return apply_changes(_nodes(spark, tables_dir), _changes(spark, tables_dir), RingHash("murmur"))


def moved_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each change in order, the records whose node ip changes, with their keys.

    The temporal ring gives the hash intervals that each change moves; they are
    joined to the records in one pass.
    """
    ring_hash = RingHash("murmur")
    changes = _changes(spark, tables_dir)
    moved = handovers(temporal_ring(_nodes(spark, tables_dir), changes, ring_hash))
    steps = changes.select(
        F.row_number().over(Window.orderBy("change_seq")).cast("bigint").alias("version"), "change_seq"
    )
    moved = moved.join(steps, "version").drop("version")
    keys = _keys(spark, tables_dir).select("key_id", "record_key")
    placed = locate(keys, ring_hash.token(F.col("record_key")), moved, ring_hash, "inner")
    return placed.select(F.col("change_seq").cast("bigint"), "key_id", "record_key", "old_ip", "new_ip")


def shard_moves_per_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebalancing plan: the records that each membership change moves."""
    return moved_records(spark, tables_dir).drop("record_key")


def shard_move_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moved row counts per change, from node and to node."""
    moves = shard_moves_per_change(spark, tables_dir)
    return moves.groupBy("change_seq", "old_ip", "new_ip").agg(F.count(F.lit(1)).alias("n_rows"))


def shard_moves_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moved rows and their key bytes per change, from node and to node, to size a rebalance."""
    return moved_records(spark, tables_dir).groupBy("change_seq", "old_ip", "new_ip").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.octet_length("record_key")).cast("bigint").alias("key_bytes")
    )


def shard_load_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per node once the whole change log is applied; nodes that own a token only."""
    ring = ring_apply_changes(spark, tables_dir)
    placed = placed_keys(spark, tables_dir, "murmur", ring)
    return load_per_node(placed, ring.select("ip").distinct())


def failure_takeovers(ring: DataFrame) -> DataFrame:
    """``ring`` plus ``takeover_ip``: who would own each token's range if its node failed, null if nobody is left.

    That is the node of the next token, upwards and around, that belongs to another ip.
    """
    upwards = Window.orderBy("token")
    every = upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("ip").over(upwards), F.first("ip").over(every))
    run_ends = ring.withColumn("_next", following).withColumn("_other", F.when(F.col("_next") != F.col("ip"), F.col("_next")))
    ahead = F.first("_other", ignorenulls=True).over(upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    around = F.first("_other", ignorenulls=True).over(every)
    return run_ends.withColumn("takeover_ip", F.coalesce(ahead, around)).drop("_next", "_other")


def node_failure_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """If one node of the current ring failed: which nodes take over its records, and how many they hold then.

    The records are placed once, on ranges that carry both their owner and its stand-in.
    """
    ring_hash = RingHash("murmur")
    ring = failure_takeovers(ring_apply_changes(spark, tables_dir).select("token", "ip"))
    ranges = ring_intervals(ring, ring_hash, ["ip", "takeover_ip"])
    keys = _keys(spark, tables_dir).select("record_key")
    placed = locate(keys, ring_hash.token(F.col("record_key")), ranges, ring_hash, "inner")
    taken = placed.groupBy("ip", "takeover_ip").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    loads = taken.groupBy(F.col("ip").alias("takeover_ip")).agg(F.sum("n_rows").alias("own_rows"))
    load_after = F.when(F.col("takeover_ip").isNotNull(), F.coalesce("own_rows", F.lit(0)) + F.col("n_rows"))
    return taken.join(loads, "takeover_ip", "left").select(
        F.col("ip").alias("failed_ip"), "takeover_ip", "n_rows", load_after.cast("bigint").alias("load_after")
    )


def ring_collisions_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens claimed by two or more distinct nodes when labels are the plain node name."""
    vnodes = virtual_nodes(_nodes(spark, tables_dir), RingHash("murmur"), DEFAULT_REPLICAS, plain_label)
    return (
        vnodes.groupBy("token")
        .agg(
            F.count_distinct("ip", "name").alias("n_nodes"),
            F.max_by("name", "node_seq").alias("owner_name"),
        )
        .where(F.col("n_nodes") >= 2)
        .select("token", "owner_name", "n_nodes")
    )


def ring_ownership_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact share of the 64-bit hash space, and token count, per node ip."""
    ring_hash = RingHash("murmur")
    nodes = _nodes(spark, tables_dir)
    ring = build_ring(nodes, ring_hash)
    intervals = ring_intervals(ring, ring_hash, ["ip"])
    span = F.col("hi").cast("decimal(38,0)") - F.col("lo").cast("decimal(38,0)") + F.lit(1)
    owned = intervals.groupBy("ip").agg(F.sum(span).alias("owned"))
    tokens = ring.groupBy("ip").agg(F.count(F.lit(1)).alias("n_tokens"))
    space = F.lit(float(2**64))
    return (
        node_ips(nodes)
        .join(tokens, "ip", "left")
        .join(owned, "ip", "left")
        .select(
            "ip",
            F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
            F.coalesce(F.col("owned").cast("double") / space, F.lit(0.0)).alias("share"),
        )
    )


def probe_keys(spark: SparkSession, n: int = PROBE_KEYS, seed: str = "ring-probe") -> DataFrame:
    """``n`` distinct, uniformly spread UUID-like probe keys, generated in parallel."""
    digest = F.sha2(F.concat(F.lit(seed + ":"), F.col("id").cast("string")), 256)
    uuid_text = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
    return spark.range(n).select(uuid_text.alias("probe_key"))


def ring_balance_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each node's share by placing 1,000,000 random probe keys on the ring."""
    ring_hash = RingHash("murmur")
    nodes = _nodes(spark, tables_dir)
    ring = build_ring(nodes, ring_hash)
    probes = probe_keys(spark)
    placed = assign(probes, ring_hash.token(F.col("probe_key")), ring, ring_hash)
    load = load_per_node(placed, node_ips(nodes), "n_probe")
    return load.withColumn("est_share", F.col("n_probe") / F.lit(float(PROBE_KEYS)))


def placed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ring_hash = RingHash("murmur")
    ring = build_ring(_nodes(spark, tables_dir), ring_hash)
    messages = read_table(spark, tables_dir, "chat_messages").select(
        "topic", "partition", "offset", F.col("key").alias("key_bytes")
    )
    with_token = messages.withColumn("token", ring_hash.token(F.col("key_bytes")))
    return assign(with_token, F.col("token"), ring, ring_hash)


def shard_assign_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat message placed on the Murmur ring by its producer key."""
    return placed_messages(spark, tables_dir).select("topic", "partition", "offset", "token", "ip")


def shard_load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per node when the topic is sharded by message key."""
    placed = placed_messages(spark, tables_dir)
    return load_per_node(placed, node_ips(_nodes(spark, tables_dir)), "n_messages")


def export_shards(placed: DataFrame, out_dir: str, columns: list[str]) -> None:
    """Write placed rows into one folder per node ip (``ip=<ip>``), columns unchanged.

    Rows are first gathered by node, in partitions of even size, so a folder holds
    as many files as its data needs rather than one from every input task.
    """
    rows = placed.where(F.col("ip").isNotNull()).select(*columns, "ip").hint("rebalance", F.col("ip"))
    rows.write.partitionBy("ip").parquet(out_dir)


def shard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split ``shard_keys`` into one folder per ring node; return (key_id, ip) read back."""
    placed = placed_keys(spark, tables_dir, "murmur")
    out_dir = f"{run_dir(spark, 'shard-export')}/shard_keys"
    export_shards(placed, out_dir, ["key_id", "record_key", "created_at"])
    schema = "key_id BIGINT, record_key STRING, created_at TIMESTAMP, ip STRING"
    return spark.read.schema(schema).parquet(out_dir).select("key_id", "ip")


# DuckDB reference SQL over the table views, used by the tests as an independent check.
# MD5 tokens: first four digest bytes, little-endian, unsigned.
_MD5_TOKEN = "CAST(('0x' || substr(md5({x}), 7, 2) || substr(md5({x}), 5, 2) || substr(md5({x}), 3, 2) || substr(md5({x}), 1, 2)) AS BIGINT)"

_MD5_RING_CTE = """
vnodes AS (
  SELECT node_seq, ip, name,
         {token} AS token
  FROM ring_nodes, range(0, 100) r(i)
), ring AS (
  SELECT token, arg_max(ip, node_seq) AS ip, arg_max(name, node_seq) AS name FROM vnodes GROUP BY token
)""".format(token=_MD5_TOKEN.format(x="('Node(ip=' || ip || ', name=' || name || ')' || CAST(i AS VARCHAR))"))

RING_BUILD_MD5_SQL = "WITH" + _MD5_RING_CTE + "\nSELECT token, ip, name FROM ring"

KEY_TOKENS_MD5_SQL = "SELECT key_id, " + _MD5_TOKEN.format(x="record_key") + " AS token FROM shard_keys"

SHARD_ASSIGN_MD5_SQL = (
    "WITH"
    + _MD5_RING_CTE
    + """,
keys AS (SELECT key_id, record_key, """
    + _MD5_TOKEN.format(x="record_key")
    + """ AS token FROM shard_keys),
lowest AS (SELECT ip, name FROM ring ORDER BY token LIMIT 1),
placed AS (
  SELECT k.key_id, k.record_key, k.token, r.ip, r.name
  FROM keys k ASOF LEFT JOIN ring r ON k.token <= r.token
)
SELECT p.key_id, p.record_key, p.token,
       CASE WHEN p.token IS NULL THEN NULL ELSE coalesce(p.ip, (SELECT ip FROM lowest)) END AS ip,
       CASE WHEN p.token IS NULL THEN NULL ELSE coalesce(p.name, (SELECT name FROM lowest)) END AS name
FROM placed p"""
)

SHARD_LOAD_MD5_SQL = (
    "WITH placed AS ("
    + SHARD_ASSIGN_MD5_SQL
    + """)
SELECT n.ip, count(p.key_id) AS n_rows
FROM (SELECT DISTINCT ip FROM ring_nodes) n LEFT JOIN placed p ON p.ip = n.ip
GROUP BY n.ip"""
)


# MurmurHash64A (seed 0x1234ABCD) of a string's UTF-8 bytes as a DuckDB expression on
# unsigned 128-bit integers reduced modulo 2^64; single-element list_transform calls bind
# intermediate values once.
_P = "18446744073709551616::UHUGEINT"
_M = "14313749767032793493::UHUGEINT"


def _le_hex(hex_text: str) -> str:
    """A hex byte string read little-endian, as a '0x…' literal text."""
    return (
        f"('0x' || array_to_string(list_transform(range(length({hex_text}) // 2 - 1, -1, -1), "
        f"lambda mm_j: substr({hex_text}, 2 * mm_j + 1, 2)), ''))"
    )


def murmur_sql(x: str) -> str:
    h = f"hex(encode({x}))"
    n = f"octet_length(encode({x}))"
    mix = f"list_transform([(({{k}}) * {_M}) % {_P}], lambda mm_k1: ((xor(mm_k1, mm_k1 >> 47)) * {_M}) % {_P})[1]"
    block = f"CAST({_le_hex(f'substr({h}, 16 * mm_i + 1, 16)')} AS UHUGEINT)"
    blocks = f"list_transform(range({n} // 8), lambda mm_i: {mix.format(k=block)})"
    seed = f"xor(305441741::UHUGEINT, (({n})::UHUGEINT * {_M}) % {_P})"
    body = f"list_reduce(list_prepend({seed}, {blocks}), lambda mm_acc, mm_k: (xor(mm_acc, mm_k) * {_M}) % {_P})"
    tail = f"CAST({_le_hex(f'substr({h}, 16 * ({n} // 8) + 1)')} AS UHUGEINT)"
    with_tail = f"CASE WHEN {n} % 8 = 0 THEN {body} ELSE (xor({body}, {tail}) * {_M}) % {_P} END"
    final = (
        f"list_transform([{with_tail}], lambda mm_a: list_transform([(xor(mm_a, mm_a >> 47) * {_M}) % {_P}], "
        f"lambda mm_b: xor(mm_b, mm_b >> 47))[1])[1]"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE list_transform([{final}], lambda mm_u: CASE WHEN mm_u >= 9223372036854775808::UHUGEINT "
        f"THEN CAST(CAST(mm_u AS HUGEINT) - 18446744073709551616::HUGEINT AS BIGINT) ELSE CAST(mm_u AS BIGINT) END)[1] END)"
    )


NODE_LABEL_SQL = "('Node(ip=' || ip || ', name=' || name || ')' || CAST(i AS VARCHAR))"

_MURMUR_RING_CTE = f"""
vnodes AS (
  SELECT node_seq, ip, name, {murmur_sql(NODE_LABEL_SQL)} AS token
  FROM ring_nodes, range(0, 100) r(i)
), ring AS (
  SELECT token, arg_max(ip, node_seq) AS ip, arg_max(name, node_seq) AS name FROM vnodes GROUP BY token
)"""

RING_BUILD_MURMUR_SQL = "WITH" + _MURMUR_RING_CTE + "\nSELECT token, ip, name FROM ring"

KEY_TOKENS_MURMUR_SQL = "SELECT key_id, " + murmur_sql("record_key") + " AS token FROM shard_keys"


def _assign_sql(ring_cte: str, token_of, source: str, key_expr: str, id_cols: str) -> str:
    """Place rows of ``source`` on ``ring``: next token at or above, else the smallest."""
    return f"""WITH{ring_cte},
items AS (SELECT {id_cols}, {key_expr} AS key_text, {token_of('key_text_src')} AS token FROM (
  SELECT *, {key_expr} AS key_text_src FROM {source})),
lowest AS (SELECT ip, name FROM ring ORDER BY token LIMIT 1),
placed AS (SELECT i.*, r.ip AS r_ip, r.name AS r_name FROM items i ASOF LEFT JOIN ring r ON i.token <= r.token)
SELECT *, CASE WHEN token IS NULL THEN NULL ELSE coalesce(r_ip, (SELECT ip FROM lowest)) END AS ip,
          CASE WHEN token IS NULL THEN NULL ELSE coalesce(r_name, (SELECT name FROM lowest)) END AS name
FROM placed"""


SHARD_ASSIGN_MURMUR_SQL = (
    "SELECT key_id, key_text AS record_key, token, ip, name FROM ("
    + _assign_sql(_MURMUR_RING_CTE, murmur_sql, "shard_keys", "record_key", "key_id")
    + ")"
)

SHARD_EXPORT_SQL = "SELECT key_id, ip FROM (" + SHARD_ASSIGN_MURMUR_SQL + ") WHERE ip IS NOT NULL"

SHARD_LOAD_SQL = (
    "WITH placed AS ("
    + SHARD_ASSIGN_MURMUR_SQL
    + """)
SELECT n.ip, count(p.key_id) AS n_rows
FROM (SELECT DISTINCT ip FROM ring_nodes) n LEFT JOIN placed p ON p.ip = n.ip
GROUP BY n.ip"""
)

_MESSAGES_PLACED = (
    "SELECT topic, \"partition\", \"offset\", token, ip FROM ("
    + _assign_sql(
        _MURMUR_RING_CTE,
        murmur_sql,
        "chat_messages",
        "CASE WHEN key IS NULL THEN NULL ELSE decode(key) END",
        'topic, "partition", "offset"',
    )
    + ")"
)

SHARD_ASSIGN_MESSAGES_SQL = _MESSAGES_PLACED

SHARD_LOAD_MESSAGES_SQL = (
    "WITH placed AS ("
    + _MESSAGES_PLACED
    + """)
SELECT n.ip, count(p.token) AS n_messages
FROM (SELECT DISTINCT ip FROM ring_nodes) n LEFT JOIN placed p ON p.ip = n.ip
GROUP BY n.ip"""
)

RING_COLLISIONS_PLAIN_SQL = f"""
WITH vnodes AS (
  SELECT node_seq, ip, name, {murmur_sql("(name || CAST(i AS VARCHAR))")} AS token
  FROM ring_nodes, range(0, 100) r(i)
)
SELECT token, arg_max(name, node_seq) AS owner_name, count(DISTINCT (ip, name)) AS n_nodes
FROM vnodes GROUP BY token HAVING count(DISTINCT (ip, name)) >= 2"""

RING_OWNERSHIP_SHARE_SQL = (
    "WITH"
    + _MURMUR_RING_CTE
    + """,
spans AS (
  SELECT ip, token,
         CAST(token AS HUGEINT) - coalesce(CAST(lag(token) OVER (ORDER BY token) AS HUGEINT), -9223372036854775809::HUGEINT)
         + CASE WHEN token = min(token) OVER () THEN 9223372036854775807::HUGEINT - CAST(max(token) OVER () AS HUGEINT) ELSE 0 END
         AS owned
  FROM ring
)
SELECT n.ip, count(s.token) AS n_tokens, coalesce(CAST(sum(s.owned) AS DOUBLE) / 18446744073709551616.0, 0.0) AS share
FROM (SELECT DISTINCT ip FROM ring_nodes) n LEFT JOIN spans s ON s.ip = n.ip
GROUP BY n.ip"""
)

# Ring versions: version 0 is the node table; version k adds change k of the log (in change_seq order).
_VERSIONED_RING_CTE = f"""
changes AS (
  SELECT row_number() OVER (ORDER BY change_seq) AS version, change_seq, lower(trim(action)) AS action, ip, name
  FROM ring_changes
), events AS (
  SELECT 0 AS version, 0 AS phase, node_seq AS seq, 'add' AS action, ip, name FROM ring_nodes
  UNION ALL
  SELECT version, 1 AS phase, change_seq AS seq, action, ip, name FROM changes
), event_tokens AS (
  SELECT e.*, {murmur_sql(NODE_LABEL_SQL)} AS token FROM events e, range(0, 100) r(i)
), versions AS (
  SELECT 0 AS v UNION ALL SELECT version FROM changes
), rings AS (
  SELECT v AS version, token, arg_max(action, (phase, seq)) AS action,
         arg_max(ip, (phase, seq)) AS ip, arg_max(name, (phase, seq)) AS name
  FROM versions, event_tokens WHERE event_tokens.version <= v
  GROUP BY v, token
), ring_v AS (SELECT version, token, ip, name FROM rings WHERE action = 'add')"""

RING_APPLY_CHANGES_SQL = (
    "WITH"
    + _VERSIONED_RING_CTE
    + "\nSELECT token, ip, name FROM ring_v WHERE version = (SELECT max(v) FROM versions)"
)

_KEYS_ON_VERSIONS = f""",
keys AS (SELECT key_id, record_key, {murmur_sql("record_key")} AS token FROM shard_keys WHERE record_key IS NOT NULL),
kv AS (SELECT k.*, v AS version FROM keys k, versions),
lowest AS (SELECT version, arg_min(ip, token) AS ip FROM ring_v GROUP BY version),
placed AS (
  SELECT kv.key_id, kv.record_key, kv.version, coalesce(r.ip, l.ip) AS ip
  FROM kv ASOF LEFT JOIN ring_v r ON kv.version = r.version AND kv.token <= r.token
  LEFT JOIN lowest l ON l.version = kv.version
)"""

SHARD_MOVES_PER_CHANGE_SQL = (
    "WITH"
    + _VERSIONED_RING_CTE
    + _KEYS_ON_VERSIONS
    + """
SELECT c.change_seq, a.key_id, a.ip AS old_ip, b.ip AS new_ip
FROM changes c
JOIN placed a ON a.version = c.version - 1
JOIN placed b ON b.version = c.version AND b.key_id = a.key_id
WHERE a.ip IS DISTINCT FROM b.ip"""
)

SHARD_MOVE_MATRIX_SQL = (
    "WITH moves AS (" + SHARD_MOVES_PER_CHANGE_SQL + ")\n"
    "SELECT change_seq, old_ip, new_ip, count(*) AS n_rows FROM moves GROUP BY 1, 2, 3"
)

SHARD_MOVES_BYTES_SQL = (
    "WITH moves AS (" + SHARD_MOVES_PER_CHANGE_SQL + ")\n"
    "SELECT change_seq, old_ip, new_ip, count(*) AS n_rows, CAST(sum(octet_length(encode(record_key))) AS BIGINT) AS key_bytes\n"
    "FROM moves JOIN shard_keys USING (key_id) GROUP BY 1, 2, 3"
)

SHARD_LOAD_FINAL_SQL = (
    "WITH"
    + _VERSIONED_RING_CTE
    + _KEYS_ON_VERSIONS
    + """
SELECT o.ip, count(p.key_id) AS n_rows
FROM (SELECT DISTINCT ip FROM ring_v WHERE version = (SELECT max(v) FROM versions)) o
LEFT JOIN placed p ON p.ip = o.ip AND p.version = (SELECT max(v) FROM versions)
GROUP BY o.ip"""
)

NODE_FAILURE_PLAN_SQL = (
    "WITH"
    + _VERSIONED_RING_CTE
    + _KEYS_ON_VERSIONS
    + """,
final AS (SELECT token, ip FROM ring_v WHERE version = (SELECT max(v) FROM versions)),
held AS (
  SELECT p.ip, k.token FROM placed p JOIN keys k USING (key_id) WHERE p.version = (SELECT max(v) FROM versions)
), others AS (
  SELECT o.ip AS failed_ip, f.token, f.ip FROM (SELECT DISTINCT ip FROM final) o JOIN final f ON f.ip <> o.ip
), firsts AS (SELECT failed_ip, arg_min(ip, token) AS ip FROM others GROUP BY failed_ip),
taken AS (
  SELECT h.ip AS failed_ip, coalesce(o.ip, f.ip) AS takeover_ip, count(*) AS n_rows
  FROM held h ASOF LEFT JOIN others o ON h.ip = o.failed_ip AND h.token <= o.token LEFT JOIN firsts f ON f.failed_ip = h.ip
  GROUP BY ALL
)
SELECT failed_ip, takeover_ip, n_rows,
       CASE WHEN takeover_ip IS NOT NULL THEN n_rows + (SELECT count(*) FROM held h WHERE h.ip = takeover_ip) END AS load_after
FROM taken"""
)


def _single_change_moves_sql(change_seq: int, token_sql) -> str:
    """Moves between the node-table ring and that ring with one logged change applied."""
    label = NODE_LABEL_SQL
    return f"""
WITH events AS (
  SELECT 0 AS phase, node_seq AS seq, 'add' AS action, ip, name, 0 AS v FROM ring_nodes
  UNION ALL
  SELECT 1, change_seq, lower(trim(action)), ip, name, 1 FROM ring_changes WHERE change_seq = {change_seq}
), event_tokens AS (SELECT e.*, {token_sql(label)} AS token FROM events e, range(0, 100) r(i)),
rings AS (
  SELECT w.v AS version, token, arg_max(action, (phase, seq)) AS action, arg_max(ip, (phase, seq)) AS ip
  FROM (VALUES (0), (1)) w(v), event_tokens WHERE event_tokens.v <= w.v GROUP BY w.v, token
), ring_v AS (SELECT version, token, ip FROM rings WHERE action = 'add'),
keys AS (SELECT key_id, record_key, {token_sql("record_key")} AS token FROM shard_keys WHERE record_key IS NOT NULL),
kv AS (SELECT k.*, w.v AS version FROM keys k, (VALUES (0), (1)) w(v)),
lowest AS (SELECT version, arg_min(ip, token) AS ip FROM ring_v GROUP BY version),
placed AS (
  SELECT kv.key_id, kv.record_key, kv.version, coalesce(r.ip, l.ip) AS ip
  FROM kv ASOF LEFT JOIN ring_v r ON kv.version = r.version AND kv.token <= r.token
  LEFT JOIN lowest l ON l.version = kv.version
)
SELECT a.key_id, a.record_key, a.ip AS old_ip, b.ip AS new_ip
FROM placed a JOIN placed b ON a.key_id = b.key_id AND a.version = 0 AND b.version = 1
WHERE a.ip IS DISTINCT FROM b.ip"""


def _md5_sql(x: str) -> str:
    return _MD5_TOKEN.format(x=x)


SHARD_MOVES_ADD_SQL = _single_change_moves_sql(1, murmur_sql)
SHARD_MOVES_REMOVE_SQL = _single_change_moves_sql(2, murmur_sql)
SHARD_MOVES_ADD_MD5_SQL = _single_change_moves_sql(1, _md5_sql)
SHARD_MOVES_REMOVE_MD5_SQL = _single_change_moves_sql(2, _md5_sql)
