"""Removal of every byte inside a long string that occurs more than once.

Two equal strings are the beginnings of two suffixes that are neighbours in the
order of all suffixes.  A whole suffix array of a corpus would take eight times
the corpus, so it is built blockwise: one bucket of suffixes at a time is
sorted, searched for neighbours that agree in their first ``WINDOW`` bytes, and
forgotten.  Spark deals each bucket over tasks, which sort their part in memory.

A difference cover tells which suffixes have such a long tie at all.  The sample
are the suffixes that start at a place whose remainder modulo ``PERIOD`` is in
``COVER``.  Every difference of two remainders occurs in the cover, so wherever
a string of ``WINDOW`` bytes occurs twice, some offset below the period leads to
sample suffixes in both, and these agree in their first ``SAMPLE`` bytes.  The
sample is sorted first.  Suffixes that lead to no tied sample suffix are unique
and are left out of the buckets.

Suffixes are in order of a 64-bit hash of the bytes compared: only ties matter
here, hashes of equal strings are equal, and buckets of them have equal sizes
whatever the texts.  Two different strings share a hash with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import (ENTRIES_PER_TASK, SCATTERED, HashTable, buckets, gathered, mounted_folder,
                                      scattered, write_arrays)
from loadaudit.llm.tables import release_shuffles
from loadaudit.llm.words import mix

WINDOW = 200
PERIOD = 133
COVER = (1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128)  # each difference modulo 133 is that of two of these
SAMPLE = WINDOW - PERIOD + 1
#: Suffix buckets that are sorted one after another.
SUFFIX_BUCKETS = 4
PIECE_BYTES = PERIOD << 12

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE_BYTES + WINDOW, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORWARD, _BACKWARD = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_PLACES = np.flatnonzero(np.isin(np.arange(PIECE_BYTES + WINDOW) % PERIOD, COVER))


@dataclass
class Piece:
    """Neighbouring short texts of a batch, or a part of a long one."""

    at: int             # where it begins in the batch's bytes
    data: np.ndarray
    bounds: np.ndarray  # text i has the bytes bounds[i] to bounds[i + 1] - 1
    own: int            # suffixes that start later belong to the next piece

    def __post_init__(self) -> None:
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * _FORWARD[:len(self.data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Of the ``n`` bytes from each start on."""
        return mix((self.sums[starts + n] - self.sums[starts]) * _BACKWARD[starts])

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the sample suffixes, and the text of each."""
        sizes = np.searchsorted(_PLACES, np.diff(self.bounds) - SAMPLE, "right")
        starts = [_PLACES[:n] + lo for n, lo in zip(sizes.tolist(), self.bounds.tolist()) if n]
        return np.concatenate(starts) if starts else np.empty(0, np.int64), np.repeat(np.arange(len(sizes)), sizes)


def _offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]], at - at[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[Piece]:
    row, last = 0, len(offsets) - 1
    while row < last:
        lo = offsets[row]
        end = int(np.searchsorted(offsets, lo + PIECE_BYTES, "right")) - 1
        if end > row:
            yield Piece(lo, data[lo:offsets[end]], offsets[row:end + 1] - lo, PIECE_BYTES)
            row = end
            continue
        for at in range(lo, offsets[row + 1], PIECE_BYTES):  # pieces keep the remainders modulo PERIOD
            part = data[at:min(at + PIECE_BYTES + WINDOW - 1, offsets[row + 1])]
            yield Piece(at, part, np.array([0, len(part)]), PIECE_BYTES)
        row += 1


def _bucket(keys: np.ndarray, n: int) -> np.ndarray:
    """Neighbouring keys share a bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def _found(table: HashTable, keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    out = np.empty(len(keys), bool)
    out[order] = table.find(keys[order], _bucket(keys[order], table.n_buckets))[0]
    return out


def _sample_keys(piece: Piece) -> np.ndarray:
    starts, _ = piece.sample()
    return piece.hashes(starts[starts < piece.own], SAMPLE)


def _suffixes(piece: Piece, tied: HashTable) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of the suffixes that lead to a tied sample suffix."""
    at, text = piece.sample()
    hit = _found(tied, piece.hashes(at, SAMPLE))
    at, text = at[hit], text[hit]
    first = np.maximum(at - PERIOD + 1, piece.bounds[text])
    last = np.minimum(np.minimum(at, piece.bounds[text + 1] - WINDOW), piece.own - 1)
    first, last = first[first <= last], last[first <= last]
    size = len(piece.data) + 1
    covered = np.cumsum(np.bincount(first, minlength=size) - np.bincount(last + 1, minlength=size)) > 0
    starts = np.flatnonzero(covered)
    return starts, piece.hashes(starts, WINDOW)


def _at_most_twice(keys: np.ndarray) -> np.ndarray:
    """In order, and without the third and further copies of each."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])


def _tied(docs: DataFrame, find: Callable[[Piece], np.ndarray], name: str, parts: int) -> HashTable:
    """The keys that occur more than once, sorted in ``parts`` buckets one after another."""
    spark = docs.sparkSession
    folder, n = mounted_folder(spark, name), buckets(spark)
    total, paths = parts * n, {}

    def entries(part: int):
        lo, hi = (np.uint64(min((k << 64) // parts, (1 << 64) - 1)) for k in (part, part + 1))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0

            def send():
                keys = _at_most_twice(np.concatenate(held))
                return scattered(_bucket(keys, total).astype(np.int64), [keys])
            for batch in batches:
                for piece in _pieces(*_offsets(batch["text"])):
                    keys = find(piece)
                    if parts > 1:
                        keys = keys[(keys >= lo) & ((keys < hi) | (part == parts - 1))]
                    held.append(keys)
                    size += len(keys)
                    if size >= 2 * ENTRIES_PER_TASK:
                        yield send()
                        held, size = [], 0
            if size:
                yield send()
        return run

    def reduce(bucket: int, columns: list) -> pa.RecordBatch:
        keys = np.sort(columns[0])
        keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
        path = write_arrays(folder, keys=keys) if len(keys) else None
        return pa.RecordBatch.from_pylist([{"bucket": bucket, "path": path}],
                                          pa.schema([("bucket", pa.int64()), ("path", pa.string())]))

    for part in range(parts):
        sent = docs.mapInArrow(entries(part), SCATTERED)
        paths |= {r.bucket: r.path for r in gathered(sent, [np.uint64], reduce, "bucket long, path string").collect()}
        del sent
        release_shuffles(spark)
    return HashTable(paths, total, [])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of strings that occur more than once.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Texts are UTF-8 bytes, a null one has none.  A byte goes if it lies in a
    string of ``WINDOW`` bytes that also starts anywhere else, in the same
    document too; the two may overlap.  Strings never cross documents and are
    judged on the texts as given, so all copies go, also those of repeated rows.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the other bytes, which may begin or end within a
    character), one row per row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = docs.select("text")
    sample = _tied(texts, _sample_keys, "sample_suffixes", 1)
    repeated = _tied(texts, lambda piece: _suffixes(piece, sample)[1], "suffixes", SUFFIX_BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _offsets(batch["text"])
            gone = np.zeros(len(data) + 1, bool)
            for piece in _pieces(data, offsets):
                starts, keys = _suffixes(piece, sample)
                starts = starts[_found(repeated, keys)]
                size = len(piece.data) + 1
                covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + WINDOW, minlength=size)) > 0
                gone[piece.at:piece.at + size - 1] |= covered[:-1]
            begins = gone[:-1].copy()
            begins[1:] &= ~gone[:-2]
            firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[firsts] = gone[firsts]

            def per_text(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
            removed = per_text(gone[:-1])
            ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone[:-1]])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(removed), pa.array(per_text(begins)), kept.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
