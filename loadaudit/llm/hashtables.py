"""Tables keyed by hashes: counted in Spark, kept as sorted arrays, memory-mapped by tasks.

Map tasks group their entries by key and send them on in one row per bucket and
column (``scattered``), so that Spark shuffles a few large rows instead of one
per entry.  A bucket's entries meet in one task (``gathered``), which groups
them again and writes them as sorted arrays into a folder that all machines
share.  The number of buckets is the session's number of shuffle partitions, so
a bucket's size is set in the same way as that of any other shuffle.  Tasks that
need the table map the files and search them (``HashTable``): only the pages
that are looked at take memory, and those can be dropped at any time.

Files get new names on every attempt and are found through the rows that
finished tasks return, so a task that is lost and runs again does no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadaudit.sources.storage import run_folder

ENTRIES_PER_TASK = 1 << 21  # entries that a map task gathers before it groups and sends them


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one, as a path that every machine has mounted."""
    where = urlsplit(run_folder(spark, name))
    if where.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need spark.checkpoint.dir on a mounted file system, not {where.scheme}:")
    os.makedirs(where.path, exist_ok=True)
    return where.path


def buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def grouped(keys: list[np.ndarray], values: list[np.ndarray], how: list[np.ufunc]) -> tuple[list, list]:
    """Entries with equal keys made one, values combined by ``how``; sorted by key."""
    if not len(keys[0]):
        return keys, values
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = False
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    at = np.flatnonzero(new)
    return [k[at] for k in keys], [f.reduceat(v[order], at) for f, v in zip(how, values)]


SCATTERED = "bucket int, columns array<binary>"


def scattered(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket with its entries, in the order they have."""
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    ends = [*at[1:], len(order)]
    columns = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()),
         pa.array([[c[lo:hi].tobytes() for c in columns] for lo, hi in zip(at, ends)], pa.list_(pa.binary()))],
        ["bucket", "columns"])


def gathered(rows: DataFrame, types: list, reduce: Callable[[int, list], pa.RecordBatch], schema: str,
             unpack: Callable[[list], list] = list) -> DataFrame:
    """``reduce(bucket, columns)`` for every bucket of scattered ``rows``, whose columns ``unpack`` restores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []

        def done():
            return reduce(bucket, [np.concatenate([np.frombuffer(p[k], t) for p in parts])
                                   for k, t in enumerate(types)])
        for batch in batches:
            for row in batch.to_pylist():
                if parts and row["bucket"] != bucket:
                    yield done()
                    parts = []
                bucket = row["bucket"]
                parts.append(unpack(row["columns"]))
        if parts:
            yield done()

    n = buckets(rows.sparkSession)
    return rows.repartition(n, "bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def write_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write arrays with the smallest fitting integer types; returns their common path."""
    path = f"{folder}/{uuid.uuid4().hex}"
    for name, values in arrays.items():
        if name != "keys" and len(values):
            values = values.astype(np.min_scalar_type(int(values.max())))
        np.save(f"{path}-{name}.npy", values)
    return path


class HashTable:
    """Sorted arrays by bucket, opened when first used in a process."""

    def __init__(self, paths: dict[int, str], n_buckets: int, names: list[str]):
        self.paths, self.n_buckets, self.names, self.open = paths, n_buckets, names, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _arrays(self, bucket: int) -> tuple | None:
        if bucket not in self.open:
            path = self.paths.get(bucket)
            self.open[bucket] = path and tuple(
                np.load(f"{path}-{name}.npy", mmap_mode="r") for name in ("keys", *self.names))
        return self.open[bucket]

    def find(self, keys: np.ndarray, bucket: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which keys are in the table, and each one's values (0 where it isn't).

        ``bucket`` says where each key lies; by default at its remainder.
        """
        bucket = (keys % np.uint64(self.n_buckets)) if bucket is None else bucket
        order = np.lexsort((keys, bucket))  # neighbours in the files are looked up together
        keys, bucket = keys[order], bucket[order]
        found = np.zeros(len(keys), bool)
        values = [np.zeros(len(keys), np.int64) for _ in self.names]
        cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
            arrays = self._arrays(int(bucket[lo])) if hi > lo else None
            if arrays is None or not len(arrays[0]):
                continue
            at = np.minimum(np.searchsorted(arrays[0], keys[lo:hi]), len(arrays[0]) - 1)
            hit = arrays[0][at] == keys[lo:hi]
            found[lo:hi] = hit
            for out, column in zip(values, arrays[1:]):
                out[lo:hi][hit] = column[at[hit]]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return found[back], [v[back] for v in values]
