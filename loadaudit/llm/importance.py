"""A sample of documents whose wording resembles that of a target.

Texts are bags of hashed features, which are runs of one to three words.  The
frequency of every bucket in the target and in all documents gives an array of
gains; a document's weight is the sum of its features' gains.  Adding Gumbel
noise to the log weights and taking the highest sums draws documents without
replacement in proportion to their weights.  The noise depends on a document's
id and a seed alone, so a draw can be repeated.  The highest scores are found
and ranked by a distributed radix sort.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.radix import radix_ranks
from loadaudit.llm.tables import stored

BUCKETS = 10_000
RUN_WORDS = 3
#: Log gains and noise are whole numbers of this part.
SCALE = 1000
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORDS_AT_ONCE = 1 << 16  # of a long text


def _features(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each part of a text, and the buckets of the runs that end in it."""
    words = (m.group() for m in _WORD.finditer((text or "").encode().lower()))  # of bytes, lower() folds A-Z only
    before: list[bytes] = []
    while part := list(islice(words, _WORDS_AT_ONCE)):
        here = before + part
        spaced = [b" " + w for w in here]
        sums, found = list(map(crc32, here)), []
        for n in range(RUN_WORDS):
            if n:
                sums = list(map(crc32, spaced[n:], sums))
            found += sums[max(0, len(before) - n):]
        yield len(part), np.array(found, np.int64) % buckets
        before = here[1 - RUN_WORDS:]


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in _features(text.as_py(), buckets):
                    np.add.at(total, found, 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        out[r.bucket] = r.n
    return out


def _gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of how much more frequent each bucket is in the target, each count raised by one."""
    rest = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * rest[0] / ((s + 1.0) * rest[1])))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def resample_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                           seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Every document's weight and score, and the rank of those that are drawn.

    ``docs`` has ``doc_id`` (long) and ``text``, ``target`` has ``text``; other
    columns are ignored.  Words are runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z lower-cased.  ``percent`` of the documents
    with ``min_words`` or more are drawn, rounded down; ties go to the smaller
    id.  Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (null if not drawn), one row per row of ``docs``.

    A null or empty text has no features and weight 0.  Rows that share an id
    share its noise and are judged by their own texts; a null id has noise of
    its own and comes after all others in a tie.  Without documents or target
    the result is empty or every gain is that of an unseen bucket.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = _gains(_bucket_counts(target, buckets), _bucket_counts(docs, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, len(batch)), np.int64)
            for i, text in enumerate(batch["text"]):
                for words, found in _features(text.as_py(), buckets):
                    rows[:, i] += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, rows)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    scored = stored(docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise)
                    .withColumn("row", F.monotonically_increasing_id()), "importance")
    able = scored.filter(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    highest = _may_be_drawn(able, drawn).select(
        "row", F.bitwise_not("score").alias("down"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"))
    ranks = radix_ranks(highest, "row", ["down", "id"]).filter(F.col("rank") <= drawn)
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def _may_be_drawn(able: DataFrame, drawn: int) -> DataFrame:
    """The rows with the ``drawn`` highest scores and those near the last of them: others need no rank."""
    lowest, highest = able.agg(F.min("score"), F.max("score")).first()
    if not drawn:
        return able.limit(0)
    step = (highest - lowest) // 10_000 + 1
    level = F.floor((F.col("score") - lowest) / step)
    seen = 0
    for r in able.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # 10,000 rows at most
        seen += r["count"]
        if seen >= drawn:
            return able.filter(F.col("score") >= lowest + r.level * step)
    return able
