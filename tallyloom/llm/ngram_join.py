"""Exact Jaccard self-join of documents on their word shingles, and the groups that its links form.

Texts with the same shingle set are one node.  Two sets can only be similar
enough if they share one of their rarest shingles (the first quarter, for a
similarity of 0.75), so each rare shingle opens a region that holds the nodes
having it among their rarest.  Any order of shingles gives exact results; those
seen often go last, which keeps regions small.  The smaller set of a similar
pair has the first shared shingle among still fewer of its rarest (the first
seventh), so members that have it later only meet smaller ones that don't.

A node is also a bitmap of its shingles, and the number of differing bits never
exceeds that of differing shingles, so pairs whose bitmaps differ too much are
left out without a look at their texts.

In a region, members next to each other in size are compared at once, which
joins most copies of a text into one group.  Only regions that still hold
members of different groups go on, as a join in a metric space.  Copies share
many shingles, so their regions hold nearly the same members; regions with the
same first member, in the order of a hash, are joined as one.  Sets are compared
with those of about their size, by bitmaps of that size: in smaller ones long
texts would fill nearly all bits and look alike.  Pivots split a region into Voronoi cells; by the triangle inequality a member can only have a
partner in cells hardly farther than its own, and is copied there; cells are
split again until they are small.  One link joins two groups, so of all pairs
whose bitmaps are close enough only the nearest of any two groups is compared
exactly; the next ones follow until the groups are one or no pair is left, so
no link between groups is missed.  Only groups that have such pairs left are
looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.staging import MAX_BROADCAST_ROWS, broadcast_if_small, stage, tidy
from tallyloom.llm.words import mix, shingle_sets, text_blocks
from tallyloom.sources.tables import read_table

# Shingles counted as frequent: at most so many, in 16 MB.  Others are ordered by their hash.
MAX_FREQUENT = 1 << 20
# Members of a region that are compared directly with those before them.
NEIGHBOURS = 8
# Bits of the shortest texts' bitmaps and of the longest's (half a MB), members of a cell that isn't split, and of a region
# of short texts that one task joins (15 MB; fewer of longer ones).
BITS = 2048
MAX_BITS = 1 << 22
CELL = 512
MAX_MEMBERS = 50_000
_COUNT_BLOCK = 2_000_000
_PAIR_BLOCK = 1_000_000


def _batch(names: str, *columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _set_id(shingles: np.ndarray) -> int:
    """One number for a shingle set; 0 for the empty set."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(texts):
        yield from shingle_sets(data, offsets, width)


def _bitmap(shingles: np.ndarray) -> bytes:
    """At least four bits a shingle, so that long texts can be told apart too; the size is a power of two."""
    size = min(MAX_BITS, max(BITS, 1 << (4 * len(shingles)).bit_length()))
    bitmap = np.zeros(size, bool)
    bitmap[shingles & np.uint64(size - 1)] = True
    return np.packbits(bitmap).tobytes()


def _level(n: Column) -> Column:
    """The power of two that is the size of the bitmap of ``n`` shingles."""
    least, most = BITS.bit_length() - 1, MAX_BITS.bit_length() - 1
    return F.greatest(F.lit(least), F.least(F.lit(most), F.length(F.bin(4 * n))))


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """The same shingles' bitmap of only ``size`` bytes, as 64-bit words."""
    return np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


def _differing(x: bytes, y: bytes) -> int:
    size = min(len(x), len(y))
    return int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum())


def _close(differing: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` shingles together, of which so many at least differ, can be similar."""
    return (100 + percent) * differing.astype(np.int64) <= (100 - percent) * sizes


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, id and bitmap (``kind`` 0); per task the shingles met more than once (``kind`` 1)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "a", "b", "n", "node", "bits"]
        held: list[np.ndarray] = []

        def repeats() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            shingles, counts = shingles[counts > 1].view(np.int64), counts[counts > 1]
            zeros = np.zeros(len(shingles), np.int64)
            held.clear()
            return pa.RecordBatch.from_arrays([*map(pa.array, (zeros + 1, shingles, zeros, counts, zeros)),
                                               pa.nulls(len(zeros), pa.binary())], names=names)

        size = 0
        for batch in batches:
            n, nodes, bitmaps = [], [], []
            for shingles in _sets(batch.column(2), width):
                n.append(len(shingles))
                nodes.append(_set_id(shingles))
                bitmaps.append(_bitmap(shingles))
                held.append(shingles)
                size += len(shingles)
                if size >= _COUNT_BLOCK:
                    yield repeats()
                    size = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(len(n), np.int64)), batch.column(0), batch.column(1),
                 pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bitmaps, pa.binary())], names=names)
        if held:
            yield repeats()

    return docs.mapInArrow(tidy(describe), "kind long, a long, b long, n long, node long, bits binary")


def _rare_shingles(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """Each node's rarest shingles, of which similar nodes share one: ``shingle``, ``size``, ``node``.

    ``size`` is twice that of the node's set, and one more where the shingle is
    too far back to be the first that the node shares with a similar larger one.
    """
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        maybe = np.zeros(1 << 22, bool)
        maybe[known >> np.uint64(42)] = True
        done: set[int] = set()
        for batch in batches:
            shingles_out, nodes_out, sizes_out = [], [], []
            for shingles in _sets(batch.column(0), width):
                n, node = len(shingles), _set_id(shingles)
                if not n or node in done:
                    continue
                if len(done) < 200_000:
                    done.add(node)
                take = n - -(-percent * n // 100) + 1
                take_smaller = n - -(-2 * percent * n // (100 + percent)) + 1
                often = np.flatnonzero(maybe[shingles >> np.uint64(42)])
                at = np.searchsorted(known, shingles[often])
                hit = np.zeros(len(often), bool)
                hit[at < len(known)] = known[at[at < len(known)]] == shingles[often][at < len(known)]
                often, at = often[hit], at[hit]
                rare = np.ones(n, bool)
                rare[often] = False
                first = shingles[rare][:take]
                if len(first) < take:
                    first = np.concatenate([first, shingles[often[np.argsort(rank[at])[:take - len(first)]]]])
                shingles_out.append(first)
                nodes_out.append(np.full(len(first), node, np.int64))
                sizes_out.append(2 * n + (np.arange(len(first)) >= take_smaller))
            if shingles_out:
                yield _batch("shingle size node", np.concatenate(shingles_out).view(np.int64),
                             np.concatenate(sizes_out), np.concatenate(nodes_out))

    return docs.select("text").mapInArrow(tidy(postings), "shingle long, size long, node long")


def _neighbours(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes close to each other in a region, and the members of regions too large for that.

    ``kind`` 0: nodes ``a`` and ``b``.  ``kind`` 1: region ``a``, member ``b`` and its set's size ``n``.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last rows before: shingle, size, node, place in the region, and the largest set so far that can be the smaller one.
        kept = [np.empty(0, np.int64)] * 5
        for batch in batches:
            shingle, size, node = (np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns))
            again = np.zeros(len(shingle), bool)
            again[1:] = (shingle[1:] == shingle[:-1]) & (node[1:] == node[:-1])
            again[:len(kept[0])] = False
            shingle, size, node = shingle[~again], size[~again], node[~again]
            n, smaller = size >> 1, size & 1 == 0
            first = np.ones(len(shingle), bool)
            first[1:] = shingle[1:] != shingle[:-1]
            index = np.arange(len(shingle))
            start = np.maximum.accumulate(np.where(first, index, 0))
            place = index - start
            last = np.maximum.accumulate(np.where(smaller, index, -1))
            partner = np.where(last >= start, n[last], 0)
            old = len(kept[0])
            if old:
                here = shingle == shingle[0]
                place[here] += kept[3][0]
                partner[here] = np.maximum(partner[here], kept[4][-1])
                partner[:old] = kept[4]
            found = []
            for step in range(1, NEIGHBOURS + 1):
                low = np.flatnonzero(shingle[step:] == shingle[:-step])
                low = low[low + step >= old]
                low = low[smaller[low] & (100 * n[low] >= percent * n[low + step])]
                found.append(np.stack([node[low], node[low + step]], 1))
            found = np.unique(np.sort(np.concatenate(found), 1), axis=0)
            fresh = index >= old
            large = np.flatnonzero(fresh & (place > NEIGHBOURS))
            opened = np.flatnonzero(fresh & (place == NEIGHBOURS + 1))
            members = np.concatenate([large, *[opened - k for k in range(1, NEIGHBOURS + 2)]])
            members = members[100 * partner[members] >= percent * n[members]]
            yield _batch("kind a b n", np.repeat([0, 1], [len(found), len(members)]),
                         np.concatenate([found[:, 0], shingle[members]]),
                         np.concatenate([found[:, 1], node[members]]),
                         np.concatenate([np.zeros(len(found), np.int64), n[members]]))
            if len(shingle):
                tail = np.flatnonzero(shingle == shingle[-1])[-NEIGHBOURS - 1:]
                kept = [c[tail] for c in (shingle, size, node, place, partner)]

    return (postings.repartition("shingle").sortWithinPartitions("shingle", "size", "node")
            .mapInArrow(tidy(pairs), "kind long, a long, b long, n long").distinct())


def _close_bitmaps(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` whose bitmaps are close enough for a link: ``a``, ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                differing = [_differing(x.as_py(), y.as_py()) for x, y in zip(batch.column(3), batch.column(4))]
                close = _close(np.array(differing), batch.column(2).to_numpy(), percent)
                yield batch.select(["a", "b"]).filter(pa.array(close))

    x = bitmaps.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("x"))
    y = bitmaps.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", F.expr("n_a + n_b"), "x", "y").mapInArrow(
        tidy(compare), "a long, b long")


def _texts(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One text of each node in ``pairs``: ``node``, ``text``."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sources = rows.join(wanted, "node").groupBy("node").agg(F.min(F.struct("text_hash", "doc_id")).alias("source"))
    sources = stage(sources.select("node", F.col("source.text_hash").alias("_hash"), F.col("source.doc_id").alias("_id")),
                    "sources")
    match = (docs["text_hash"] == sources["_hash"]) & docs["doc_id"].eqNullSafe(sources["_id"])
    texts = stage(docs.join(broadcast_if_small(sources), match).select("node", "text"), "texts")
    if texts.count() > sources.count():  # rows that repeat both id and text
        texts = stage(texts.dropDuplicates(["node"]), "texts")
    return texts


def _measure(pairs: DataFrame, docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` that are links, by their exact similarity: ``a``, ``b``.

    Texts are sent to their pairs, not shingle sets, which take twice the room.
    """
    pairs = stage(pairs, "pairs")
    texts = _texts(docs, rows, pairs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in [whole.slice(at, 500) for at in range(0, whole.num_rows, 500)]:
                link = []
                for x, y in zip(_sets(batch.column(2), width), _sets(batch.column(3), width)):
                    x, y = (x, y) if len(x) <= len(y) else (y, x)
                    both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                    either = len(x) + len(y) - both
                    link.append(100 * both >= percent * either)
                yield batch.select(["a", "b"]).filter(pa.array(link, pa.bool_()))

    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(tidy(measure), "a long, b long")


def _nearest(found: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Of the pairs (row, row, differing bits) between any two groups the ``most`` nearest."""
    sides = np.sort(group[found[:, :2]], axis=1)
    order = np.lexsort((found[:, 1], found[:, 0], found[:, 2], sides[:, 1], sides[:, 0]))
    found, sides = found[order], sides[order]
    index = np.arange(len(found))
    first = np.ones(len(found), bool)
    first[1:] = (sides[1:] != sides[:-1]).any(1)
    return found[index - np.maximum.accumulate(np.where(first, index, 0)) < most]


def _close_pairs(bits: np.ndarray, n: np.ndarray, group: np.ndarray, percent: int, most: int,
                 depth: int = 0) -> np.ndarray:
    """Pairs of different groups whose bitmaps differ by no more than those of similar sets can.

    Returns (row, row, differing bits) of the ``most`` nearest pairs between any two groups.
    Two sets whose own bitmaps are both larger than these are left to those.
    """
    found = [np.empty((0, 3), np.int64)]
    if len(n) < 2 or (group == group[0]).all():
        return found[0]
    if len(n) > CELL and depth < 3:
        pivots = np.linspace(0, len(n) - 1, 16).astype(np.int64)
        far = np.stack([np.bitwise_count(bits ^ bits[p]).sum(1) for p in pivots], 1).astype(np.int64)
        window = -(-2 * (100 - percent) * n // percent)  # twice as far as a partner can be
        inside = far <= (far.min(1) + window)[:, None]
        if inside.sum() < 4 * len(n):  # else the cells overlap too much to be worth it
            for cell in inside.T:
                rows = np.flatnonzero(cell)
                close = _close_pairs(bits[rows], n[rows], group[rows], percent, most, depth + 1)
                close[:, :2] = rows[close[:, :2]]
                found.append(close)
            found = np.concatenate(found)
            found[:, :2].sort(axis=1)
            return _nearest(np.unique(found, axis=0), group, most)
    # All pairs but those inside the largest group.
    names, sizes = np.unique(group, return_counts=True)
    size = 64 * bits.shape[1]
    own = (4 * n < size) | (size == MAX_BITS)
    held = 0
    for row in np.flatnonzero(group != names[sizes.argmax()]):
        other = np.flatnonzero((group != group[row]) & (own | own[row])
                               & (100 * np.minimum(n, n[row]) >= percent * np.maximum(n, n[row])))
        differing = np.bitwise_count(bits[other] ^ bits[row]).sum(1).astype(np.int64)
        close = _close(differing, n[other] + n[row], percent)
        pairs = np.stack([np.full(close.sum(), row), other[close], differing[close]], 1)
        pairs[:, :2].sort(axis=1)
        found.append(pairs)
        held += len(pairs)
        if held > _PAIR_BLOCK:
            found = [_nearest(np.unique(np.concatenate(found), axis=0), group, most)]
            held = 0
    return _nearest(np.unique(np.concatenate(found), axis=0), group, most)


def _members_of_groups(members: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of the regions' ``members`` that are in a group of one of the ``nodes``."""
    component = F.coalesce("component", "node").alias("component")
    wanted = stage(nodes.join(groups, "node", "left").select(component).distinct(), "open-groups")
    return (members.join(groups, "node", "left").select("region", "node", "n", component)
            .join(broadcast_if_small(wanted), "component", "left_semi").select("region", "node", "n"))


def _join_regions(members: DataFrame, groups: DataFrame, bitmaps: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs of different ``groups`` that may be similar, the ``most`` nearest of any two groups: ``a``, ``b``, ``rank``.

    ``members`` has ``region``, ``node`` and ``n``; ``groups`` has ``node`` and ``component``.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [_folded(b.as_py(), (1 << level) // 8).tobytes() for level, b in zip(batch.column(1).to_pylist(), batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(folded, pa.binary())], names=["node", "level", "bits"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> pa.RecordBatch:
            region = pa.Table.from_batches(held)
            node, n, group = (region.column(k).to_numpy() for k in (4, 5, 6))
            bits = np.frombuffer(b"".join(region.column(7).to_pylist()), np.uint64).reshape(len(n), -1)
            found = _close_pairs(bits, n, group, percent, most)
            sides = np.sort(group[found[:, :2]], axis=1)
            held.clear()
            return _batch("a b differing x y", *np.sort(node[found[:, :2]], axis=1).T, found[:, 2], *sides.T)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = np.stack([batch.column(k).to_numpy() for k in range(4)])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(low, high - low)
                if held and part.num_rows and [c[0] for c in part.columns[:4]] != [c[0] for c in held[0].columns[:4]]:
                    yield pairs()
                held.append(part)
        if held:
            yield pairs()

    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = grouped.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                              F.min(F.xxhash64("node")).alias("first")).where("x != y")
    unsettled = stage(unsettled.select("region", "first"), "regions")
    # A set meets those of its size and, by bitmaps of their size, the smaller ones that it can be similar to.
    levels = F.explode(F.sequence(_level(F.ceil(percent * F.col("n") / 100)), _level(F.col("n")))).alias("level")
    joined = (grouped.join(broadcast_if_small(unsettled), "region").select("first", "node", "n", "component").distinct()
              .select("first", levels, "node", "n", "component"))
    joined = stage(joined, "region-members")
    folded = bitmaps.select("node", levels, "bits").mapInArrow(tidy(fold), "node long, level int, bits binary")
    # The members of a very large region are dealt into parts, and every two parts meet in a task.
    room = F.floor(F.lit(MAX_MEMBERS * BITS) / F.pow(F.lit(2), "level"))
    large = joined.groupBy("first", "level").agg(F.ceil(F.count("*") / F.greatest(room, F.lit(1))).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    placed = joined.join(broadcast_if_small(stage(large, "large-regions")), ["first", "level"], "left")
    placed = F.broadcast(placed) if joined.count() <= MAX_BROADCAST_ROWS else placed
    placed = (folded.join(placed, ["node", "level"])
              .withColumn("part", F.pmod(F.xxhash64("node"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .select("first", "level", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"),
                      "node", "n", "component", "bits"))
    found = (placed.repartition("first", "level", "x", "y").sortWithinPartitions("first", "level", "x", "y")
             .mapInArrow(tidy(join), "a long, b long, differing long, x long, y long").distinct())
    nearest = F.row_number().over(Window.partitionBy("x", "y").orderBy("differing", "a", "b"))
    return found.select("a", "b", nearest.alias("rank")).where(F.col("rank") <= most)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are linked: ``100 * |both| >= percent * |either|``.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (of the
    text, to tell rows of one id apart), ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` reachable by links.  Words are split at ASCII white
    space, with A-Z lower-cased.  A text of fewer than ``width`` words has its
    whole word sequence as one shingle.  A NULL text or one without words has
    none and is linked with nothing.  Rows whose group has no ``doc_id`` at all
    get NULL.  Other columns are ignored.  Sets and shingles are told apart by
    64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    described = stage(_describe(docs, width), "shingle-sets")
    rows = described.where("kind = 0").select(
        F.col("a").alias("doc_id"), F.col("b").alias("text_hash"), F.col("n").alias("n_shingles"), "node")
    frequent = (described.where("kind = 1").groupBy("a").agg(F.sum("n").alias("n")).where("n >= 4")
                .orderBy(F.desc("n"), "a").limit(MAX_FREQUENT).toPandas())
    frequent = np.ascontiguousarray(frequent["a"].to_numpy(np.int64)[::-1]).view(np.uint64)  # the most frequent last
    near = stage(_neighbours(_rare_shingles(docs, frequent, width, percent), percent), "neighbours")
    pairs = near.where("kind = 0").select("a", "b")
    members = near.where("kind = 1").select(F.col("a").alias("region"), F.col("b").alias("node"), "n")

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(members.select("node")).distinct()
    bitmaps = described.where("kind = 0").join(wanted, "node").groupBy("node").agg(
        F.first("n").alias("n"), F.first("bits").alias("bits"))
    bitmaps = stage(bitmaps, "bitmaps")

    links = _measure(_close_bitmaps(pairs, bitmaps, percent), docs, rows, width, percent)
    groups = connected_components(links)
    most = 1
    while True:
        # One link joins two groups, so only their nearest pairs are measured; more of them if those were no links.
        nearest = stage(_join_regions(members, groups, bitmaps, percent, most), "region-pairs")
        if nearest.isEmpty():
            break
        more = _measure(nearest.select("a", "b"), docs, rows, width, percent)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
        left = nearest.where(F.col("rank") == most)
        if left.isEmpty():
            break
        left = left.select(F.col("a").alias("node")).union(left.select("b"))
        members = stage(_members_of_groups(members, left, groups), "open-members")
        most *= 16
    nodes = (rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(smallest, "component").select("node", "component_id")
    return rows.join(nodes, "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the row of the smallest ``doc_id`` stays, all columns kept.

    Rows of that ``doc_id`` and the same text count once.  Texts without words
    and rows of groups without any ``doc_id`` stay.
    """
    groups = stage(similar_groups(docs), "groups").where("n_shingles > 0 and component_id is not null")
    text_hash = F.xxhash64("text")
    kept = groups.where("doc_id = component_id").groupBy("component_id").agg(
        F.min("text_hash").alias("text_hash"), F.count("*").alias("rows"))
    extra = groups.join(kept.select(F.col("component_id").alias("doc_id"), "text_hash", "component_id"),
                        ["doc_id", "text_hash", "component_id"], "left_anti")
    extra = stage(extra.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "copies")
    match = docs["doc_id"].eqNullSafe(extra["_id"]) & (text_hash == extra["_hash"])
    single = docs.join(broadcast_if_small(extra), match, "left_anti")
    repeated = stage(kept.where("rows > 1").select(F.col("component_id").alias("_id"), F.col("text_hash").alias("_hash")),
                     "repeated")
    if repeated.isEmpty():
        return single
    match = (single["doc_id"] == repeated["_id"]) & (text_hash == repeated["_hash"])
    repeated = F.broadcast(repeated) if repeated.count() <= 100_000 else repeated
    return single.join(repeated, match, "left_anti").union(
        single.join(repeated, match, "left_semi").dropDuplicates(["doc_id"]))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each of ``documents`` with the size of its shingle set and its group's smallest ``doc_id``."""
    return similar_groups(read_table(spark, folder, "documents")).drop("text_hash")
