"""Content-addressed manifest of a dataset, with a proof of membership for every row.

Each row is a leaf, named by the SHA-256 digest of its fields. The leaves of a
group form a Merkle tree in which up to three consecutive nodes share a parent, and
the groups' roots form one more tree, whose root names the whole dataset. Every
inner node is a record from its digest to its children's digests.

A proof is found from the root down: the digits of a leaf's rank in base three say
which child to open next, and the children passed by are collected. Reversed, these
path segments lead from the leaf back to the root. Leaves below the same node share
their way to it, so proving all of them opens every record once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtide.llm.common import broadcast_if_small, stored
from ringtide.operators.sequence import with_global_index

FANOUT = 3
LEVELS = 7  # built by one shuffle, so 3 ** 7 digests meet in a row at most
SPAN = FANOUT**LEVELS

LEAF_COLUMNS = ("tree", "rank", "size")


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has the rows given plus ``tree``, ``rank`` and ``size`` (leaves of the tree).

    ``nodes`` has ``height``, ``digest`` and ``children``; ``roots`` has ``tree``,
    ``height`` and ``digest``.
    """

    leaves: DataFrame
    nodes: DataFrame
    roots: DataFrame


def row_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a row: each field as ``<bytes>:<value>``, or ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` plus their ``tree`` (one per value of ``group``, in its order), ``rank`` in it and its ``size``.

    Null is a group of its own, the first one. No task has to hold a whole group.
    """
    placed = with_global_index(rows, [group, *order], "_place")
    groups = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_place").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = broadcast_if_small(stored(groups, "manifest-groups"))
    joined = placed.join(groups, F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*rows.columns, "tree", (F.col("_place") - F.col("tree")).alias("rank"), "size")


def build(leaves: DataFrame) -> Manifest:
    """The trees over ``leaves``, which need ``tree``, ``rank``, ``size`` and ``digest``."""

    def parents(level: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(level), F.lit(FANOUT))
        return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(level, i, FANOUT), ""), 256))

    def raised(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((F.col("size") > SPAN) | (F.size(top) > 1), F.concat(levels, F.array(parents(top)))).otherwise(levels)

    def records(above: Column, below: Column) -> Column:
        return F.transform(
            above,
            lambda digest, i: F.struct(
                (F.col("height") + below + 1).alias("height"),
                digest.alias("digest"),
                F.slice(F.col("levels")[below], i * FANOUT + 1, FANOUT).alias("children"),
            ),
        )

    nodes, roots = [], []
    level = leaves.select(*LEAF_COLUMNS, "digest", F.lit(0).alias("height"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        blocks = level.groupBy("tree", "size", "height", F.floor(F.col("rank") / SPAN).cast("bigint").alias("rank")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("run")
        )
        rounds = F.sequence(F.lit(1), F.lit(LEVELS))
        blocks = blocks.withColumn("levels", F.aggregate(rounds, F.array(F.col("run.digest")), raised))
        built = stored(
            blocks.select(
                "tree", "rank", F.ceil(F.col("size") / SPAN).alias("size"),
                (F.col("height") + F.size("levels") - 1).alias("top"),
                F.element_at("levels", -1)[0].alias("digest"),
                F.flatten(F.transform(F.slice("levels", 2, LEVELS), records)).alias("nodes"),
            ).withColumnRenamed("top", "height"),
            "manifest-blocks",
        )
        nodes.append(built.select(F.inline("nodes")))
        roots.append(built.where("size = 1").select("tree", "height", "digest"))
        if largest <= SPAN:
            break
        largest = -(-largest // SPAN)
        level = built.where("size > 1").select(*LEAF_COLUMNS, "digest", "height")
    every_node, every_root = nodes[0], roots[0]
    for more_nodes, more_roots in zip(nodes[1:], roots[1:]):
        every_node, every_root = every_node.unionByName(more_nodes), every_root.unionByName(more_roots)
    # Repeated rows can give equal subtrees; a digest has one record all the same.
    once = every_node.groupBy("height", "digest").agg(F.first("children").alias("children"))
    return Manifest(leaves, stored(once, "manifest-nodes"), stored(every_root, "manifest-roots"))


def prove(manifest: Manifest, requests: DataFrame | None = None, above: DataFrame | None = None) -> DataFrame:
    """``requests`` plus ``path``, the way from each leaf up to its root.

    ``requests`` are rows of ``manifest.leaves``, by default all of them; their columns
    are kept but for ``size``. A path is an array of segments ``(before, after)``: the
    joined digests of the nodes beside the one on the path. ``above`` adds to each
    ``tree`` the ``path`` from its root to the root of a tree over the trees.
    """
    segments = "array<struct<before:string,after:string>>"
    roots = manifest.roots.withColumn("index", F.lit(0).cast("bigint"))
    if above is None:
        roots = roots.withColumn("path", F.array().cast(segments))
    else:
        roots = roots.join(above.select("tree", F.reverse("path").alias("path")), "tree")

    def passed_by(digit: Column) -> Column:
        before, after = F.slice("children", F.lit(1), digit), F.slice("children", digit + 2, F.lit(FANOUT))
        segment = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        return F.concat("path", F.array(segment))

    node = ["tree", "index", "digest", "path"]
    waiting = None
    for height in range(roots.agg(F.max("height")).first()[0] or 0, 0, -1):
        here = roots.where(F.col("height") == height).select(node)
        here = here if waiting is None else here.unionByName(waiting)
        if requests is not None:
            asked = requests.select("tree", F.floor(F.col("rank") / FANOUT**height).cast("bigint").alias("index")).distinct()
            here = here.join(asked, ["tree", "index"], "left_semi")
        opened = here.join(manifest.nodes.where(F.col("height") == height).select("digest", "children"), "digest")
        waiting = opened.select("tree", "index", "path", "children", F.posexplode("children").alias("digit", "digest")).select(
            "tree", (F.col("index") * FANOUT + F.col("digit")).alias("index"), "digest", passed_by(F.col("digit")).alias("path")
        )
    # Leaves are asked for by parent, so that their long paths are not shuffled one by one.
    lone = roots.where("height = 0").select("tree", "index", "path", F.lit(None).cast("array<string>").alias("children"))
    parents = lone if waiting is None else lone.unionByName(opened.select("tree", "index", "path", "children"))
    wanted = manifest.leaves if requests is None else requests
    kept = [c for c in wanted.columns if c not in LEAF_COLUMNS]
    grouped = wanted.groupBy("tree", F.floor(F.col("rank") / FANOUT).cast("bigint").alias("index")).agg(
        F.collect_list(F.struct("rank", *kept)).alias("asked")
    )
    found = parents.join(grouped, ["tree", "index"]).select("tree", "path", "children", F.inline("asked"))
    way = F.when(F.col("children").isNull(), F.col("path")).otherwise(passed_by((F.col("rank") % FANOUT).cast("int")))
    return found.select("tree", "rank", *kept, F.reverse(way).alias("path"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def prove_dataset(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Every row with its place in the dataset's manifest.

    ``rows`` needs ``digest`` (see ``row_digest``) and the columns named. Groups are
    ordered by ``group``, null first, and a group's rows by ``order``, then by digest. Returns the
    columns of ``rows`` plus ``subroot`` (of the row's group), ``root`` and ``path``.
    A group of a single row has that row's digest as its root. Repeated rows are
    separate leaves, and an empty table gives no rows.
    """
    groups = build(stored(ranked(stored(rows, "manifest-rows"), group, [*order, "digest"]), "manifest-leaves"))
    tops = groups.roots.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "digest")
    whole = build(stored(ranked(tops, "all", ["group"]), "manifest-subroots"))
    top = whole.roots.first()
    above = stored(prove(whole).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest-tops")
    proofs = prove(groups, above=above).join(broadcast_if_small(above.select("tree", "subroot")), "tree")
    return proofs.select(*rows.columns, "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "path")
