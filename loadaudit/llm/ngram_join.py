"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two documents link when their sets of n-grams overlap by at least
``MIN_SIMILARITY``.  The search treats a document as a point whose coordinates
count its n-grams by group (n-grams are hashed into groups).  The sum over the
groups of the smaller count bounds the overlap of two documents from above, for
boxes around many points as well, so an R-tree over the points finds all pairs
that may link; only those are compared n-gram by n-gram.

The tree's top is distributed.  With as many groups as there are hash values a
point has few occupied groups, and two linked documents nearly always occupy
the same two neighbouring ones among their first ``REGIONS + 1``: every
document enters one region for each such neighbouring pair.  Sets of fewer
n-grams than that always meet; of larger pairs at the threshold less than one
in 10**9 doesn't.  Each region that holds several documents gets a packed
R-tree over ``GROUPS`` coarser groups.

Copies with equal sets are one point.  Documents that others already connect
need no comparison: a first search links each point to its closest partner per
region, a second one compares every remaining pair of different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.components import connected_components
from loadaudit.llm.tables import stored
from loadaudit.llm.tiles import by_group, in_tiles, shared_groups
from loadaudit.llm.words import FOLDED, blocks, mix, windows

NGRAM = 5
REGIONS = 32
GROUPS = 256
LEAF = 32        # points per leaf, and children per node, of a region's tree
TILE = 2048      # a region of more points is searched in tiles of twice as many

# similarity >= 0.8 in whole numbers: 9 * overlap >= 4 * (size of a + size of b)
MIN_SIMILARITY = 0.8


def linked(overlap, sizes):
    """Whether sets that share ``overlap`` items, with ``sizes`` in all, link."""
    return 9 * overlap >= 4 * sizes


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Every text's distinct n-grams as sorted hashes; shorter texts are one n-gram."""
    for block in blocks(texts, FOLDED):
        grams = windows(block.hashes, NGRAM)
        for lo, hi in zip(block.bounds[:-1], block.bounds[1:]):
            n = hi - lo
            yield np.unique(grams[lo:hi - NGRAM + 1] if n >= NGRAM else windows(block.hashes[lo:hi], n)
                            if n else grams[:0])


def set_id(grams: np.ndarray) -> int | None:
    """A hash of a whole set; an empty set has none."""
    return int(mix(grams.sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, regions = [], [], []
        for grams in ngram_sets(batch["text"]):
            first = mix(grams[:REGIONS + 1])
            sizes.append(len(grams))
            keys.append(set_id(grams))
            regions.append(mix(first[:-1] * np.uint64(3) + first[1:]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(regions, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "regions"])


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 64):
            sets = list(ngram_sets(batch["text"].slice(row, 64)))
            counts = [np.bincount((grams >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                      .astype(np.uint32).tobytes() for grams in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(counts, pa.binary()), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                ["set_id", "size", "counts", "grams"])


def summed_minima(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and of ``b`` the sum over the groups of the smaller count."""
    out = np.zeros((len(a), len(b)), np.float32)
    level = 1
    top = min(a.max(initial=0), b.max(initial=0))
    if top > 16:  # high counts: one group after another
        for g in range(a.shape[1]):
            out += np.minimum.outer(a[:, g], b[:, g])
        return out
    while level <= top:  # min(x, y) is the number of levels that both reach
        out += (a >= level).astype(np.float32) @ (b >= level).astype(np.float32).T
        level += 1
    return out


class PackedRTree:
    """Points in leaves of ``LEAF``, packed by size and leading counts.

    A node keeps the highest count of each group and the smallest size below
    it, which bound the overlap with, and the demands of, every point in it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > LEAF:
            upper, least = self.levels[-1]
            at = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(upper, at), np.minimum.reduceat(least, at)))

    def partners(self, leaf: slice) -> tuple[np.ndarray, np.ndarray]:
        """Points that may link with one of the leaf's, and the overlap bounds."""
        points, sizes = (x[leaf] for x in self.levels[0])
        box, least = points.max(0, keepdims=True), sizes.min()
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, 0, -1):
            upper, smallest = self.levels[depth]
            nodes = nodes[linked(summed_minima(box, upper[nodes])[0], least + smallest[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            nodes = nodes[nodes < len(self.levels[depth - 1][1])]
        return nodes, summed_minima(points, self.levels[0][0][nodes])


def _search(region: int, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray,
            component: np.ndarray, own: list, closest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one region that may link and lie in different components."""
    tree, pairs = PackedRTree(counts, sizes), []
    order = tree.order
    for lo in range(0, len(ids), LEAF):
        mine = order[lo:lo + LEAF]
        at, bound = tree.partners(slice(lo, lo + LEAF))
        others = order[at]
        may = linked(bound, sizes[mine][:, None] + sizes[others])
        may &= component[mine][:, None] != component[others]
        may &= ids[mine][:, None] > ids[others]  # each pair once
        if closest_only:
            best = np.where(may, bound / np.maximum(sizes[mine][:, None], sizes[others]), -1)
            i = np.flatnonzero(may.any(1))
            j = best[i].argmax(1) if len(i) else i
        else:
            i, j = np.nonzero(may)
        pairs.append((mine[i], others[j]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    if not closest_only:  # in the first region that both are in
        first = np.array([np.intersect1d(own[i], own[j]).min() == region for i, j in zip(a, b)], bool)
        a, b = a[first], b[first]
    return ids[a], ids[b]


def _region_pairs(closest_only: bool):
    def found(rows: pa.Table) -> pa.RecordBatch:
        ids, sizes, component = (rows[c].to_numpy() for c in ("set_id", "size", "component"))
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32).reshape(-1, GROUPS)
        a, b = _search(rows["region"][0].as_py(), ids, sizes, counts, component, rows["own"].to_pylist(), closest_only)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return by_group(["region", "tile"], found)


def _confirmed(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs whose n-gram sets are similar enough."""
    a = points.select(F.col("set_id").alias("a"), F.col("grams").alias("x"))
    b = points.select(F.col("set_id").alias("b"), F.col("grams").alias("y"))
    return (pairs.distinct().join(a, "a").join(b, "b")
            .filter(linked(F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")))
            .select("a", "b"))


def ngram_jaccard_components(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    There is one row per row of ``docs``.  Words are runs of anything but ASCII
    white space, with A-Z lower-cased.  ``component_id`` is the smallest
    ``doc_id`` that can be reached over links.  A text that is null or has no
    words has no n-grams and its own id as component.  Rows that repeat an id
    are documents of their own.  Rows without an id link with nothing and have a
    null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_id long, regions array<long>"), "ngram_sketches")

    known = sketches.dropna(subset=["doc_id", "set_id"])
    sets = known.groupBy("set_id").agg(
        F.first("regions").alias("regions"), F.min("doc_id").alias("doc_id"))
    entries = sets.select("set_id", F.explode(F.array_distinct("regions")).alias("region"))
    entries = stored(shared_groups(entries, "region", "set_id"), "ngram_regions")

    own = entries.groupBy("set_id").agg(F.sort_array(F.collect_list("region")).alias("own"))
    texts = known.join(own.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"))
    points = stored(docs.join(texts, "doc_id").select("text").mapInArrow(
        _points, "set_id long, size long, counts binary, grams array<long>"), "ngram_points")
    points = points.dropDuplicates(["set_id"])

    members = in_tiles(entries, "members", "set_id", TILE).select("region", "tile", "set_id").join(
        points.select("set_id", "size", "counts").join(own, "set_id"), "set_id")

    def search(component: DataFrame | None, closest_only: bool) -> DataFrame:
        rows = members.withColumn("component", F.col("set_id")) if component is None else (
            members.join(component.withColumnRenamed("vertex", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
        pairs = (rows.repartition("region", "tile").sortWithinPartitions("region", "tile")
                 .mapInArrow(_region_pairs(closest_only), "a long, b long"))
        return stored(_confirmed(pairs, points), "ngram_links")

    first = search(None, closest_only=True)
    component = stored(connected_components(first), "ngram_components")
    rest = search(component, closest_only=False)
    component = connected_components(first.unionByName(rest))

    named = (known.groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(component.withColumnRenamed("vertex", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
