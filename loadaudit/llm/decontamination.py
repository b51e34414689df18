"""Training documents that contain passages of benchmark items.

An item's windows are its runs of ``WINDOW`` consecutive words; a shorter item
is one window.  The hashes of all windows form a set that every task holds, and
documents are scanned against it word by word.  What hits is then compared
with the items' windows in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import (SCATTERED, HashTable, buckets, gathered, mounted_folder, scattered,
                                      write_arrays)
from loadaudit.llm.tables import stored
from loadaudit.llm.words import ALNUM, Block, blocks, inside, windows

WINDOW = 10
#: Up to this many windows (8 bytes each) are broadcast; more are mapped from files.
BROADCAST_WINDOWS = 4_000_000


def _words(block: Block, start: int, n: int) -> str:
    """The ``n`` words from ``start`` on, lower-cased and joined by spaces."""
    return b" ".join(block.data[block.starts[i]:block.ends[i]].tobytes().lower() for i in range(start, start + n)).decode()


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], ALNUM):
            rows = []
            for i, (lo, hi) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
                n = int(min(WINDOW, hi - lo))
                hashes = windows(block.hashes[lo:hi], n).view(np.int64) if n else []
                item = batch["item_id"][block.first_row + i].as_py()
                rows += [{"item_id": item, "n": n, "hash": int(h), "words": _words(block, lo + k, n)}
                         for k, h in enumerate(hashes)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("item_id", pa.string()), ("n", pa.int32()), ("hash", pa.int64()), ("words", pa.string())]))


class _SortedSet:
    def __init__(self, spark, keys: np.ndarray):
        self.keys = spark.sparkContext.broadcast(np.sort(keys))

    def find(self, keys: np.ndarray) -> np.ndarray:
        held = self.keys.value
        if not len(held):
            return np.zeros(len(keys), bool)
        if not hasattr(self, "likely"):  # most windows are ruled out by their last bits
            self.likely = np.zeros(1 << 22, bool)
            self.likely[held & np.uint64((1 << 22) - 1)] = True
        found = self.likely[keys & np.uint64((1 << 22) - 1)]
        at = np.flatnonzero(found)
        found[at] = held[np.minimum(np.searchsorted(held, keys[at]), len(held) - 1)] == keys[at]
        return found

    def __getstate__(self):
        return {"keys": self.keys}


class _MappedSet:
    def __init__(self, hashes: DataFrame):
        spark = hashes.sparkSession
        folder, n = mounted_folder(spark, "benchmark_windows"), buckets(spark)

        def scatter(batches):
            for batch in batches:
                keys = batch["hash"].to_numpy().view(np.uint64)
                yield scattered(keys % np.uint64(n), [keys])

        def write(bucket, columns):
            return pa.RecordBatch.from_pylist(
                [{"bucket": bucket, "path": write_arrays(folder, keys=np.unique(columns[0]))}])
        files = gathered(hashes.select("hash").mapInArrow(scatter, SCATTERED), [np.uint64], write,
                         "bucket long, path string").collect()
        self.table = HashTable({r.bucket: r.path for r in files}, n, [])

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self.table.find(keys)[0]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents contain windows of benchmark items.

    ``docs`` has ``doc_id`` (long) and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored.  Words are runs of ASCII letters
    and digits and of characters beyond ASCII, with A-Z lower-cased.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``items`` (ids, as text and sorted, of
    the items with occurring windows) and ``spans`` (the hits' first and last
    byte in the UTF-8 text).  Null texts have no words, and items without an id
    or without words are never found.
    """
    spark = docs.sparkSession
    items = stored(benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
                   .mapInArrow(_item_windows, "item_id string, n int, hash long, words string"), "benchmark_windows")
    lengths = sorted(r.n for r in items.select("n").distinct().collect())  # WINDOW at most
    hashes = items.select("hash").distinct()
    if hashes.count() <= BROADCAST_WINDOWS:
        held = _SortedSet(spark, hashes.toPandas()["hash"].to_numpy(np.int64).view(np.uint64))
    else:
        held = _MappedSet(hashes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in blocks(batch["text"], ALNUM):
                n_docs = len(block.bounds) - 1
                hits = [[] for _ in range(n_docs)]
                of = block.rows()
                for n in lengths:
                    keys = windows(block.hashes, n)
                    for at in np.flatnonzero(held.find(keys) & inside(block, n)):
                        i = int(of[at])
                        hits[i].append({"start": int(at - block.bounds[i]), "n": n, "words": _words(block, at, n),
                                        "first": int(block.starts[at] - block.texts[i]),
                                        "last": int(block.ends[at + n - 1] - block.texts[i]) - 1})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n_docs)), batch["doc_id"].slice(block.first_row, n_docs),
                     pa.array(block.n_words, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("words", pa.string()),
                                                        ("first", pa.int64()), ("last", pa.int64())])))],
                    ["row", "doc_id", "n_words", "hits"])
                row += n_docs

    scanned = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "row long, doc_id long, n_words long, "
              "hits array<struct<start: int, n: int, words: string, first: long, last: long>>"), "scanned_documents")
    by_window = items.groupBy("n", "words").agg(F.collect_set("item_id").alias("items"))
    found = (scanned.select("row", F.inline("hits")).join(by_window, ["n", "words"]).groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("n") - 1)))))
        .cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans")))
    none = F.array().cast("array<string>")
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<first: long, last: long>>")).alias("spans"))
