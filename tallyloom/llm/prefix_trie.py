"""The trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share nodes, and with them the work
that a model's cache does once.  A node is known by a running 128-bit hash of the
turns up to it, so the trie is built by one grouped aggregate.

Totals are rolled up in bands of a fixed number of depths.  Each node is added to
its ancestors inside its band only; then, from the deepest band up, the completed
totals of a band's top nodes are added to their ancestors in the band above.  A
node is so repeated at most as often as a band is high, and there are as many
rounds as bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import broadcast_if_small, stage

NODE = ["depth", "a", "b"]
# Conversation ids joined into one string before a node's strings meet.
_IDS = 4096
# Nodes with more children than this are joined to them by a broadcast.
_WIDE = 10_000


def _prefixes(turns: DataFrame, band: int) -> DataFrame:
    """For each turn its node, the nodes of up to ``band`` turns before it (``path``, itself last), its text's size and
    whether it is the last."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    given = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    order = Window.partitionBy("conv_id").orderBy("depth")
    numbered = turns.select("conv_id", "turn", role, text).select(
        "conv_id", F.row_number().over(given).alias("depth"), "role", "text")
    hashed = numbered.select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
                             *[F.xxhash64(F.lit(c), "depth", "role", "text").alias(c) for c in "ab"])
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    nodes = hashed.select("conv_id", "depth", "n_bytes", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"])
    return nodes.select("*", F.collect_list(F.struct(*NODE)).over(order.rowsBetween(-band, 0)).alias("path"),
                        F.lead("depth").over(order).isNull().alias("last"))


def _hash_members(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ``conv_id`` that end there, ascending and joined by commas: ``ends_sha256``.

    Any number of conversations can end at one node: their ids are joined in
    parts first, and the parts are hashed one after another.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            *keys, ids = [column.to_pylist() for column in batch.columns]
            for key, part in zip(zip(*keys), ids):
                if key == node:
                    sha.update(b",")
                elif node:
                    done.append((*node, sha.hexdigest()))
                    sha = hashlib.sha256()
                node = key
                sha.update(part.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, sha.hexdigest())])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([*map(pa.array, list(zip(*rows)) or [()] * 4, types)],
                                          names=[*NODE, "ends_sha256"])

    ids = F.transform(F.array_sort(F.collect_list(F.struct("conv_id"))), lambda x: F.coalesce(x["conv_id"].cast("string"), F.lit("")))
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / _IDS).alias("part")).agg(F.array_join(ids, ",").alias("ids"))
    return (parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
            .mapInArrow(digest, "depth int, a long, b long, ends_sha256 string"))


def _sum_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def _roll_up(nodes: DataFrame, band: int) -> DataFrame:
    """Leaves and saved bytes in the subtree of every node below the root."""
    values = ["n_leaves", "saved"]
    place = (F.col("depth") - 1) % band  # in its band, from the top
    inside = F.slice("path", -(place + 1), place + 1)
    totals = stage(_sum_up(nodes.where("depth > 0").select(F.inline(inside), *values)), "band-totals")
    tops = nodes.where((F.col("depth") > 1) & (place == 0)).select(*NODE, F.slice("path", 1, band).alias("above"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    found, below = [totals], None
    for depth in range((deepest - 1) // band * band + 1, 1, -band):
        complete = totals.where(F.col("depth") == depth)
        if below is not None:
            complete = _sum_up(complete.union(below.where(F.col("depth") == depth)))
        below = tops.where(F.col("depth") == depth).join(complete, NODE).select(F.inline("above"), *values)
        below = stage(_sum_up(below), "band-totals")
        found.append(below)
    return _sum_up(reduce(DataFrame.union, found))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = 8) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name more ``conv_id``, which have no turns.  Returns ``conv_id`` (the
    smallest of the node's members, the conversations that begin with it),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (bytes
    of text in its subtree that members after a node's first repeat) and
    ``ends_sha256`` (of the ids of the conversations that end there).

    Turns are ordered by ``turn`` (NULL first), equal ones by role and text;
    NULL roles and texts count as empty; repeated rows are turns of their own;
    turns without ``conv_id`` form one conversation; other columns are ignored.
    Without any conversation there is no node.  A conversation's turns are
    sorted by one task.
    """
    prefixes = stage(_prefixes(turns, band), "prefixes")
    known = prefixes.select("conv_id", F.lit(True).alias("spoken"))
    if conversations is not None:
        known = known.union(conversations.select("conv_id", F.lit(False)))
    known = stage(known.groupBy("conv_id").agg(F.max("spoken").alias("spoken")), "conversations")
    top = [F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")]

    nodes = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                        F.max("n_bytes").alias("n_bytes"), F.first("path").alias("path"))
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *top, "conv_id", "n_convs", F.lit(0).cast("long"), F.array().cast(prefixes.schema["path"].dataType))
    nodes = stage(nodes.union(root), "nodes")
    parent = F.when(F.col("depth") > 1, F.get("path", F.size("path") - 2)).when(F.col("depth") == 1, F.struct(*top))
    children = nodes.where("depth > 0").select(parent.alias("parent")).groupBy("parent").agg(
        F.count("*").alias("n_children")).select("parent.*", "n_children")
    nodes = nodes.join(children, NODE, "left").select(
        *NODE, "conv_id", "n_convs", "path", parent.alias("parent"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.isnull("n_children").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    nodes = stage(nodes, "nodes")

    whole = nodes.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).select(*top, "n_leaves", "saved")
    ends = prefixes.where("last").select(*NODE, "conv_id").union(known.where("not spoken").select(*top, "conv_id"))
    found = (nodes.drop("n_leaves", "saved", "path").join(_roll_up(nodes, band).union(whole), NODE)
             .join(_hash_members(ends), NODE, "left"))
    found = stage(found, "rolled-up")
    # A node can be the parent of most others, so wide ones go to their children instead.
    parents = nodes.where("n_children > 0").select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   (F.col("n_children") > _WIDE).alias("wide"))
    wide = broadcast_if_small(stage(parents.where("wide").drop("wide"), "wide-nodes"))
    linked = found.join(wide, "parent").unionByName(
        found.where("depth > 0").join(wide, "parent", "left_anti").join(parents.where("not wide").drop("wide"), "parent")
    ).unionByName(found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(found.schema["conv_id"].dataType)))
    return linked.select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         F.col("saved").alias("saved_tokens"),
                         F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
