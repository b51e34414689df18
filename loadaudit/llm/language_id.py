"""The language of a text by cross-parsing.

A text is parsed with a language's sample into the longest phrases that occur
in the sample; the better the language fits, the longer and so the fewer the
phrases.  A suffix automaton of each sample recognises all its substrings.
Where it can't go on a phrase ends and the next begins, which makes it a table
of steps: one look-up per letter and language, done for many pieces of text at
once.  A language's phrases count in proportion to the logarithm of its sample's
size, since more text has longer matches by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of what is learned from: documents are taken in random order until a
#: language's sample is full.  Many languages share ``ALL_SAMPLES_BYTES``, but each
#: may have ``LEAST_BYTES``.
SAMPLE_DOCUMENTS = 300
SAMPLE_BYTES = 60_000
ALL_SAMPLES_BYTES = 600_000
LEAST_BYTES = 200
PIECE = 512           # bytes that are parsed in one go; pieces of a text are parsed side by side
_STRIPE = 4 << 20     # bytes that a task holds in pieces at a time

# Letters and bytes of characters beyond ASCII stand for themselves, A-Z for
# a-z, and everything else for a gap between words.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123] = np.arange(97, 123)
_CLASS[65:91] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


def _letters(data: np.ndarray) -> np.ndarray:
    """The bytes' classes, with each run of gaps made one."""
    out = _CLASS[data]
    keep = out > 0
    keep[1:] |= out[:-1] > 0
    return out[keep]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The steps from every state; state 0 is the start, and all substrings of ``text`` can be followed."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in text:
        now = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = now
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                clone = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[now] = clone
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = clone
                    p = link[p]
        last = now
    return steps


class PhraseCounter:
    """Counts a text's phrases of longest matches with a sample."""

    def __init__(self, sample: bytes):
        text = _letters(np.frombuffer(sample, np.uint8))
        steps = suffix_automaton(text.tobytes())
        used = np.unique(text)
        self.column = np.zeros(256, np.int32)  # 0 for bytes that the sample lacks
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        # A step holds 4 * the next state + the phrases that end with it.
        start = np.full(self.width, 1, np.int32)
        for c, to in steps[0].items():
            start[self.column[c]] = 4 * to
        self.table = np.tile(start + 1, (len(steps), 1))
        self.table[0] = start
        for state, row in enumerate(steps):
            for c, to in row.items():
                self.table[state, self.column[c]] = 4 * to
        self.table = self.table.ravel()
        self.weight = float(np.log2(len(text) + 2))

    def count(self, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``pieces``, which are sorted by falling length."""
        columns = self.column[pieces]
        state, phrases = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i, n in enumerate(np.searchsorted(-lengths, -np.arange(len(pieces)), "left")):
            step = self.table[state[:n] * self.width + columns[i, :n]]
            phrases[:n] += step & 3
            state[:n] = step >> 2
        return phrases + (state > 0)


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in pieces, one a column, by falling length; their lengths and texts."""
    letters = [_letters(np.frombuffer(t, np.uint8)) for t in texts]
    counts = np.array([-(-len(x) // PIECE) for x in letters])
    out = np.zeros((int(counts.sum()), PIECE), np.uint8)
    lengths = np.full(len(out), PIECE)
    ends = np.cumsum(counts)
    for x, end, n in zip(letters, ends, counts):
        if n:
            out[end - n:end].reshape(-1)[:len(x)] = x
            lengths[end - 1] = len(x) - (n - 1) * PIECE
    order = np.argsort(-lengths, kind="stable")
    return np.ascontiguousarray(out[order].T), lengths[order], np.repeat(np.arange(len(texts)), counts)[order]


def language_samples(docs: DataFrame, learn: Column) -> dict[str, bytes]:
    """Up to ``SAMPLE_BYTES`` of text per value of ``lang`` among the rows to learn from.

    Texts that fit a sample come first.  The last one taken is cut to the room
    that is left, so every language with letters in any of its texts has a sample.
    """
    labelled = docs.filter(learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    n = max(1, labelled.select("lang").distinct().count())
    limit = max(LEAST_BYTES, min(SAMPLE_BYTES, ALL_SAMPLES_BYTES // n))
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang", (F.octet_length("text") > limit).alias("long"))
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_DOCUMENTS)
              .groupBy("doc_id", "lang").agg(F.min("place").alias("place")))
    # At most SAMPLE_DOCUMENTS ids per language, and of these only what fits a sample is fetched.
    start = F.regexp_replace("text", r"^\P{L}+", "").cast("binary").substr(1, limit)
    texts = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "place", start.alias("text"))
    before = F.sum(F.octet_length("text").cast("long")).over(
        Window.partitionBy("lang").orderBy("place", "text").rowsBetween(Window.unboundedPreceding, -1))
    rows = (texts.withColumn("room", limit - F.coalesce(before, F.lit(0))).filter("room > 0")
            .select("lang", "place", "room", "text").collect())
    out: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place, -r.room)):
        text = bytes(row.text[:row.room]).decode(errors="ignore")  # without a part of a character at the cut
        out[row.lang] = out.get(row.lang, b"") + text.encode() + b"\n"
    return out


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every document's language, learned from the rows that aren't ``held_out``.

    ``docs`` has ``doc_id`` (long), ``text`` and ``lang``; other columns are
    ignored, and a null condition counts as false.  Returns ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``, one row per row of ``docs``.  The
    score is 0 if another language parses the text as well and nears 1 the more
    phrases the next best language needs.  ``und`` with score 0 stands for texts
    that are null or have no letters, and for all texts if nothing is labelled.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    samples = language_samples(docs, ~F.col("held_out"))
    names = np.array([*sorted(samples), "und"], dtype=object)
    held = docs.sparkSession.sparkContext.broadcast([samples[k] for k in names[:-1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [PhraseCounter(sample) for sample in held.value]

        def judged(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
            pieces, lengths, text = _pieces(texts)
            cost = np.ones((len(counters) + 1, len(texts))) * np.inf
            for k, counter in enumerate(counters):
                cost[k] = counter.weight * np.bincount(text, counter.count(pieces, lengths), len(texts))
            best = cost.argmin(0)
            least = cost.min(0)
            cost[best, np.arange(len(texts))] = np.inf
            unknown = ~rows["letters"].to_numpy(zero_copy_only=False) | np.isinf(least)
            score = np.where(unknown, 0.0, 1 - np.where(unknown, 0, least) / np.maximum(cost.min(0), 1e-9))
            return pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["held_out"], pa.array(names[np.where(unknown, -1, best)], pa.string()),
                 pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

        for batch in batches:
            first, texts, size = 0, [], 0
            for i, text in enumerate(batch["text"]):
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= _STRIPE or i == len(batch) - 1:
                    yield judged(batch.slice(first, len(texts)), texts)
                    first, texts, size = i + 1, [], 0

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", "held_out", letters).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double")
