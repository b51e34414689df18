"""Near-duplicate embeddings with spherical-cap filters.

A filter is a direction; a vector passes if it lies in the cap around it.  Two
similar vectors pass many common filters, others hardly any, so only vectors
that share a filter are compared.  The directions form ``CODES`` product codes: a
rotated vector is cut in two halves, each half has ``CODEWORDS`` random unit
vectors, and every combination of two is a filter.  The filters that a vector passes are listed
without trying them all: a half's codeword is followed up only if the other
half's best one could still lift the sum over the threshold.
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

MIN_COSINE = 0.93
CODEWORDS = 512
CODES = 6
CAP = 3.8    # threshold in standard deviations of a random vector's projection
TILE = 1024  # a filter with more vectors is searched in tiles of twice as many
SMALL = 32   # tiles of up to so many vectors are first searched many at a time


def product_codes(dim: int) -> list[list[np.ndarray]]:
    """For each code the rotated unit codewords of both halves of ``dim`` components."""
    rng, codes = np.random.default_rng(dim), []
    for _ in range(CODES):
        rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        halves = [rng.standard_normal((CODEWORDS, len(part))) @ part
                  for part in (rotation[:(dim + 1) // 2], rotation[(dim + 1) // 2:])]
        codes.append([(c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300)).astype(np.float32)
                      for c in halves])
    return codes


def passed_filters(unit: np.ndarray, codes: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors in rows: pairs of a row and a filter that it passes."""
    least = min(CAP * np.sqrt(2 / unit.shape[1]), 0.9)  # few components: caps that some filter always has
    unit, rows, filters = unit.astype(np.float32), [], []
    for k, (first, second) in enumerate(codes):
        a, b = unit @ first.T, unit @ second.T
        row, i = np.nonzero(a + b.max(1, keepdims=True) >= least)
        at, j = np.nonzero(a[row, i][:, None] + b[row] >= least)
        rows.append(row[at])
        filters.append((k * CODEWORDS + i[at]) * CODEWORDS + j)
    return np.concatenate(rows), np.concatenate(filters)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes: dict[int, list] = {}
    for batch in batches:
        for lo in range(0, len(batch), 512):
            part = batch.slice(lo, 512)
            vectors = [np.array(v, np.float64) for v in part["embedding"].to_pylist()]
            filters: list = [None] * len(vectors)
            for dim in {len(v) for v in vectors}:
                rows = np.array([i for i, v in enumerate(vectors) if len(v) == dim])
                if dim not in codes:
                    codes[dim] = product_codes(dim)
                row, passed = passed_filters(_units(np.stack([vectors[i] for i in rows])), codes[dim])
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(rows) + 1))
                for k, i in enumerate(rows):
                    filters[i] = passed[order[ends[k]:ends[k + 1]]]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["kind"], pa.array(filters, pa.list_(pa.int64()))], ["row", "kind", "filters"])


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares can't overflow then
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unit_rows(embedding: pa.ListArray) -> np.ndarray:
    return _units(embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(embedding), -1))


def _with_near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without those of small tiles that hold no near pair.

    Most tiles are such, with two or three vectors that only share a filter by
    chance.  All small tiles of a batch are searched at once: each row is
    compared with the next in its tile, then with the one after, and so on.
    """
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch["filter"].to_numpy(), batch["tile"].to_numpy()])
        tile = np.r_[0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))]
        keep = np.bincount(tile) > SMALL
        keep[[0, -1]] = True  # these may go on in the batches beside this one
        size = batch["embedding"].value_lengths().to_numpy()
        for n in np.unique(size):  # a tile's vectors have equal numbers of components
            at = np.flatnonzero((size == n) & ~keep[tile])
            if not len(at):
                continue
            unit, own = _unit_rows(batch["embedding"].take(pa.array(at))), tile[at]
            for step in range(1, SMALL):
                i = np.flatnonzero(own[step:] == own[:-step])
                if not len(i):
                    break
                near = np.einsum("ij,ij->i", unit[i], unit[i + step]) >= MIN_COSINE - 1e-9
                keep[own[i[near]]] = True
        yield batch.filter(pa.array(keep[tile]))


def _linked(rows: pa.Table) -> pa.RecordBatch:
    """Links that a tile's filter is the first to have: their number and a spanning forest."""
    ids, block, n = rows["row"].to_numpy(), rows["block"].to_numpy(), len(rows)
    unit = _unit_rows(rows["embedding"].combine_chunks())
    mine, own = rows["filter"][0].as_py(), rows["own"].combine_chunks()
    filters, owner = own.flatten().to_numpy(), np.repeat(np.arange(n), own.value_lengths().to_numpy())
    filters, owner = filters[filters < mine], owner[filters < mine]
    near = np.zeros((n, n), bool)
    for lo in range(0, n, 128):
        part = slice(lo, lo + 128)
        near[part] = (unit[part] @ unit.T >= MIN_COSINE) & (ids[part, None] < ids)
        if len(np.unique(block)) > 1:  # pairs within a block belong to that block's own tile
            near[part] &= block[part, None] != block
        if near[part].any():  # leave out pairs that an earlier filter has too
            columns = np.unique(filters[(owner >= lo) & (owner < lo + 128)])
            if len(columns):
                at = np.minimum(np.searchsorted(columns, filters), len(columns) - 1)
                has = columns[at] == filters
                passed = np.zeros((n, len(columns)), np.float32)
                passed[owner[has], at[has]] = 1
                near[part] &= passed[part] @ passed.T == 0
    links = near.sum(0) + near.sum(1)
    a, b = np.nonzero(near)
    root = np.arange(n)
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    keep = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(links[keep], pa.int64()), pa.array(ids[root[keep]])],
                                      ["row", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Groups of near-duplicate vectors: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored.  Vectors link if their labels and
    numbers of components are equal and their cosine is ``MIN_COSINE`` or more.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest
    ``vec_id`` that can be reached over links, and ``kept`` marks the row that
    has it.  Vectors that are null, empty or zero, or that have null or
    non-finite components, and those without label or id link with nothing.
    Rows that repeat an id are vectors of their own.

    No pair below the limit is ever linked.  A pair at the limit is missed if no
    common filter has both, which happens to less than one in a hundred.
    """
    vector = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & vector.isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "label", "embedding").select(
        "vec_id", F.xxhash64("label", F.size("embedding")).alias("kind"), F.coalesce(usable, F.lit(False)).alias("usable"),
        "embedding", F.monotonically_increasing_id().alias("row")), "vectors")
    # A filter only joins vectors of one kind: equal label and number of components.
    entries = rows.filter("usable").select("row", "kind", "embedding").mapInArrow(
        _filters, "row long, kind long, filters array<long>").select(
        "row", F.explode("filters").alias("filter"), "kind").select("row", F.xxhash64("kind", "filter").alias("filter"))
    entries = stored(shared_groups(entries, "filter", "row"), "vector_filters")
    own = entries.groupBy("row").agg(F.collect_list("filter").alias("own"))
    keys = ["filter", "tile"]
    found = stored(in_tiles(entries, "members", "row", TILE).drop("members")
                   .join(rows.select("row", "embedding").join(own, "row"), "row").repartition(*keys)
                   .sortWithinPartitions(*keys)
                   .mapInArrow(lambda batches: by_group(keys, _linked)(_with_near_pairs(batches)),
                               "row long, links long, root long"),
                   "vector_links")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    component = stored(connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))),
                       "vector_components").withColumnRenamed("vertex", "row")
    named = rows.select("row", "vec_id").join(component, "row")
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component = component.join(least, "component").select("row", "component_id")
    own = F.coalesce("component_id", "vec_id")
    return rows.join(links, "row", "left").join(component, "row", "left").select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), own.alias("component_id"),
        F.coalesce(F.col("vec_id") == own, F.lit(False)).alias("kept"))
