"""Removal of word sequences that an earlier document has already.

A window is ``WINDOW`` consecutive words.  Comparing all windows of a corpus
would shuffle one entry per word, so a sparse set of anchors finds the places
worth comparing.  An anchor is a shorter run of words that starts at a position
whose remainder modulo ``PERIOD`` is in ``COVER``.  Every difference of two
remainders occurs in the cover, so wherever a window stands in two documents,
some offset below the period puts an anchor at a covered position in both:
an equal window always shares an aligned anchor.

The first pass finds the anchors that occur in more than one document, the
second extends them to the whole windows around them and finds the first
document of each, and the third removes what an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import (ENTRIES_PER_TASK, SCATTERED, HashTable, buckets, gathered, grouped,
                                      mounted_folder, scattered, write_arrays)
from loadaudit.llm.words import PLAIN, Block, blocks, inside, windows

WINDOW = 13
PERIOD = 7
COVER = (1, 2, 4)  # each difference modulo 7 is that of two of these
ANCHOR = WINDOW - PERIOD + 1


def _anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the block's anchors."""
    place = (np.arange(len(block.hashes)) - np.repeat(block.bounds[:-1], block.n_words)) % PERIOD
    at = np.flatnonzero(np.isin(place[:max(0, len(place) - ANCHOR + 1)], COVER) & inside(block, ANCHOR))
    return at, windows(block.hashes, ANCHOR)[at]


def _shared_windows(block: Block, anchors: HashTable) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that hold an anchor of several documents."""
    at, keys = _anchors(block)
    near = np.zeros(len(block.hashes) + PERIOD, bool)
    for back in range(PERIOD):  # the anchor may start anywhere in the window's first PERIOD words
        near[np.maximum(at[anchors.find(keys)[0]] - back, 0)] = True
    ok = inside(block, WINDOW)
    at = np.flatnonzero(near[:len(ok)] & ok)
    return at, windows(block.hashes, WINDOW)[at]


def _entries(find, n: int):
    """Map tasks: each key with its first document and whether others have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send():
            keys, docs = (np.concatenate(x) for x in zip(*held))
            (keys,), (first, last) = grouped([keys], [docs, docs], [np.minimum, np.maximum])
            return scattered(keys % np.uint64(n), [keys, first, (first < last).astype(np.uint8)])
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"], PLAIN):
                at, keys = find(block)
                held.append((keys, ids[block.first_row + block.rows()[at]]))
                size += len(keys)
                if size >= ENTRIES_PER_TASK:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()
    return run


def _several(docs: DataFrame, find, name: str) -> HashTable:
    """The keys that several documents have, with the first of these documents."""
    spark = docs.sparkSession
    folder, n = mounted_folder(spark, name), buckets(spark)

    def reduce(bucket: int, columns: list) -> pa.RecordBatch:
        keys, first, more = columns
        (keys,), (least, most, more) = grouped([keys], [first, first, more], [np.minimum, np.maximum, np.maximum])
        several = (least < most) | (more > 0)
        base = int(least.min())
        path = write_arrays(folder, keys=keys[several], first=least[several] - base)
        return pa.RecordBatch.from_pylist([{"bucket": bucket, "path": path, "base": base}])

    rows = docs.mapInArrow(_entries(find, n), SCATTERED)
    files = gathered(rows, [np.uint64, np.int64, np.uint8], reduce, "bucket long, path string, base long").collect()
    table = HashTable({r.bucket: r.path for r in files}, n, ["first"])
    table.base = np.zeros(n, np.int64)
    for r in files:
        table.base[r.bucket] = r.base
    return table


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages of earlier documents.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by one space, with one row per row of ``docs`` (``doc_id`` long,
    ``text``; other columns are ignored).  A word goes if it lies in a window
    whose words, as written, also stand in a document with a smaller
    ``doc_id``.  Windows are judged on the texts as given.  Repetition within a
    document stays, and so do texts shorter than a window.  A null text has no
    words.  A row without an id loses nothing and counts as no earlier document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.dropna()
    anchors = _several(known, _anchors, "anchors")
    earlier = _several(known, lambda block: _shared_windows(block, anchors), "windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for block in blocks(batch["text"], PLAIN):
                at, keys = _shared_windows(block, anchors)
                row = block.first_row + block.rows()[at]
                found, (first,) = earlier.find(keys)
                first = first + earlier.base[(keys % np.uint64(earlier.n_buckets)).astype(np.int64)]
                hit = np.zeros(len(block.hashes) + 1, np.int64)
                start = at[found & has_id[row] & (first < ids[row])]
                np.add.at(hit, start, 1)
                np.add.at(hit, start + WINDOW, -1)
                gone = np.cumsum(hit)[:-1] > 0
                n = len(block.bounds) - 1
                texts, removed = [], []
                for i, (lo, hi) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
                    words = (batch["text"][block.first_row + i].as_py() or "").encode().split()
                    drop = gone[lo:hi]
                    removed.append(int(drop.sum()))
                    if removed[-1]:
                        words = [words[k] for k in np.flatnonzero(~drop)]
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first_row, n), pa.array(block.n_words, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
