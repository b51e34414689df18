"""An interpolated modified Kneser-Ney n-gram model of words.

Spark first counts the words of the training texts and numbers them, frequent
ones first, as small numbers take little room in shuffles.  Then it counts every
run of ``order`` neighbouring words.
Shorter runs count by how many different words they follow, which comes from the
runs one word longer.  For each context the model keeps its total and how many
words follow it once, twice or more often.  All counts are kept as sorted arrays
of hashes (see ``packed``) that scoring tasks map into memory, so the model
may be larger than a task's memory and never passes the driver.

Texts begin with start marks, which aren't tokens, and finish with an end mark,
which is one.  Probabilities of all known words and one unknown word add up to 1
after any context.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import SCATTERED, buckets, gathered, grouped, mounted_folder, scattered
from loadaudit.llm.packed import PackedTable, write_packed
from loadaudit.llm.tables import release_shuffles
from loadaudit.llm.words import FOLDED, Block, blocks, mix

ORDER = 3
#: The end mark as a word; the numbers of words not in the training texts, of the start mark and of the first word.
END = mix(np.array([2], np.uint64))[0]
UNKNOWN, START, FIRST = np.arange(3, dtype=np.uint64)
#: Tokens that a task counts together before it sends them on.
TOKENS_PER_PART = 1 << 20
#: A frequent word's pairs are spread over this many buckets.
SPREAD = 8


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All words and end marks, and the place of each text's first."""
    n = len(block.bounds) - 1
    tokens = np.full(len(block.hashes) + n, END)
    tokens[np.arange(len(block.hashes)) + block.rows()] = block.hashes
    return tokens, block.bounds[:-1] + np.arange(n)


def _with_context(numbers: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """The ``order - 1`` words before each token, and the token."""
    words = [numbers]
    for _ in range(order - 1):
        before = np.concatenate([[START], words[0][:-1]])
        before[first] = START
        words.insert(0, before)
    return words


def _key(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each run of words."""
    key = mix(words[0])
    for w in words[1:]:
        key = mix(key * np.uint64(3) + w)
    return key


def _bucket(words: list[np.ndarray], n: int) -> np.ndarray:
    """Where runs are counted: those with equal contexts together, but for single words as contexts."""
    bucket = _key(words[:-1]) % np.uint64(n)
    return (bucket + words[-1] % np.uint64(SPREAD)) % np.uint64(n) if len(words) == 2 else bucket


def _by_key(words: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Equal runs made one, with their counts added: keys in order, words and counts."""
    keys = _key(words)
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[at], [w[order[at]] for w in words], np.add.reduceat(counts[order], at)


def _by_context(contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    (keys,), values = grouped([contexts], [counts, *((counts == k).astype(np.int64) for k in (1, 2)),
                                           (counts > 2).astype(np.int64)], [np.add] * 4)
    return keys, values


def _sent(words: list[np.ndarray], n: int, note: str = "") -> pa.RecordBatch:
    """Runs and how often each occurs, by bucket.  Those with the same first words lie together."""
    _, words, counts = _by_key(words, np.ones(len(words[0]), np.int64))
    place = words[0]
    for w in words[1:]:  # if this wraps around, the order is only less helpful
        place = (place << np.uint64(64 // len(words))) + w
    order = np.argsort(place)
    words = [w[order] for w in words]
    return _packed(_bucket(words, n), [*words, counts[order]], note)


def _packed(bucket: np.ndarray, columns: list[np.ndarray], note: str = "") -> pa.RecordBatch:
    """Columns of eight-byte numbers by bucket, compressed with bytes of equal weight together, as most are 0.

    The places of files travel with the first row, and so only if this attempt's rows are used.
    """
    rows = scattered(bucket, columns).to_pylist()
    for i, row in enumerate(rows):
        planes = [np.frombuffer(c, np.uint8).reshape(-1, 8).T.tobytes() for c in row["columns"]]
        row["columns"] = [*(len(c).to_bytes(8, "little") + pa.compress(c, "zstd", asbytes=True) for c in planes),
                          b"" if i else note.encode()]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("columns", pa.list_(pa.binary()))]))


def _unpacked(columns: list[bytes]) -> list[bytes]:
    *columns, note = columns
    planes = [pa.decompress(c[8:], int.from_bytes(c[:8], "little"), "zstd", asbytes=True) for c in columns]
    return [*(np.frombuffer(c, np.uint8).reshape(8, -1).T.tobytes() for c in planes), note]


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, by the numbers of entries counted 1 to 4 times."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return np.array([0.0, *(min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else k / 2
                            for k in (1, 2, 3))])


@dataclass
class Runs:
    """Counts of all runs of one length."""

    table: PackedTable
    contexts: PackedTable | None  # single words as contexts are in the table of words
    discounts: np.ndarray


@dataclass
class NgramModel:
    runs: list[Runs]     # of 2, 3, ... words
    numbers: PackedTable  # counts and numbers by word
    words: PackedTable    # what follows each word, and how many it follows
    tokens: int           # of the training texts, end marks included
    vocabulary: int       # distinct ones
    distinct_pairs: int
    word_discounts: np.ndarray
    left_over: float     # share of the lowest order's mass that unseen words get

    def probabilities(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's probability, its count in the training texts, and the place of each text's first token."""
        tokens, first = _tokens(block)
        different, at = np.unique(tokens, return_inverse=True)
        count, numbers = self.numbers.find(different)
        numbers = numbers.astype(np.uint64)
        count, *stats, follows = (x[at] for x in (count, *self.words.find(_key([numbers]))))
        words = _with_context(numbers[at], first, len(self.runs) + 1)
        begin = [x[0] for x in self.words.find(_key([np.array([START])]))]
        before = [np.concatenate([[s], x[:-1]]) for s, x in zip(begin, stats)]
        for s, x in zip(begin, before):
            x[first] = s
        d = self.word_discounts
        p = ((follows - d[np.minimum(follows, 3)]) / max(1, self.distinct_pairs)
             + self.left_over / (self.vocabulary + 1))
        for k, runs in enumerate(self.runs, 2):
            run, d = words[-k:], runs.discounts
            found, = runs.table.find(_key(run), _bucket(run, runs.table.n_buckets))
            seen, once, twice, more = runs.contexts.find(_key(run[:-1])) if runs.contexts else before
            upper = found - d[np.minimum(found, 3)] + (d[1] * once + d[2] * twice + d[3] * more) * p
            p = np.where(seen > 0, upper / np.maximum(seen, 1), p)
        return p, count, first

    def score(self, block: Block) -> dict[str, np.ndarray]:
        """Per text: tokens, known ones, and log10 probabilities by the model and by single words."""
        p, count, first = self.probabilities(block)
        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        add = lambda x: np.add.reduceat(x, first)
        return {"n_tokens": add(np.ones(len(p), np.int64)), "n_known": add((count > 0).astype(np.int64)),
                "base_score": add(base), "score": add(np.log10(p))}


def fit_ngram_model(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Count the model over all rows of ``texts`` (column ``text``; null: empty)."""
    if order < 2:
        raise ValueError("the order is 2 or more")
    spark = texts.sparkSession
    folder, n = mounted_folder(spark, "language_model"), buckets(spark)

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        held, size = [], 0
        for batch in batches:
            for block in blocks(batch["text"], FOLDED):
                held.append(_tokens(block))
                size += len(held[-1][0])
                if size >= TOKENS_PER_PART:
                    yield held
                    held, size = [], 0
        if size:
            yield held

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            words, counts = np.unique(np.concatenate([tokens for tokens, _ in part]), return_counts=True)
            yield _packed(words % np.uint64(n), [words, counts])

    def number_words(bucket: int, columns: list) -> pa.RecordBatch:
        (keys,), (counts,) = grouped(columns[:1], columns[1:2], [np.add])
        numbers = np.empty(len(keys), np.uint64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(keys)) * n + bucket + int(FIRST)
        return pa.RecordBatch.from_pylist([{"bucket": bucket, "path": write_packed(folder, keys, [counts], numbers),
                                            "words": len(keys), "tokens": int(counts.sum())}])

    texts = texts.select(F.col("text").cast("string"))
    numbered = gathered(texts.mapInArrow(count_words, SCATTERED), [np.uint64, np.int64, np.uint8], number_words,
                        "bucket long, path string, words long, tokens long", _unpacked).collect()
    numbers = PackedTable({r.bucket: r.path for r in numbered}, n, 2)
    release_shuffles(spark)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            different, at = np.unique(np.concatenate([tokens for tokens, _ in part]), return_inverse=True)
            found = numbers.find(different)[1].astype(np.uint64)[at]
            begins = np.cumsum([0, *(len(tokens) for tokens, _ in part[:-1])])
            yield _sent(_with_context(found, np.concatenate([b + f for b, (_, f) in zip(begins, part)]), order), n)

    def write_runs(k: int):
        """Keeps the runs of ``k`` words and sends on what they say about shorter ones."""
        def write(bucket: int, columns: list) -> pa.RecordBatch:
            keys, words, counts = _by_key(columns[:k], columns[k])
            note = {"order": k, "bucket": bucket, "path": write_packed(folder, keys, [counts]),
                    "counts": _counts_of_counts(counts).tolist()}
            contexts, stats = _by_context(_key(words[:-1]), counts)
            if k > 2:
                note["contexts"] = write_packed(folder, contexts, stats)
            notes = columns[-1].tobytes().decode() + json.dumps(note) + "\n"
            if k > 2:
                return _sent(words[1:], n, notes)
            (tokens,), (follows,) = grouped([_key(words[1:])], [np.ones(len(keys), np.int64)], [np.add])
            both, none = np.concatenate([contexts, tokens]), np.zeros(len(tokens), np.int64)
            return _packed(both % np.uint64(n), [both, *(np.concatenate([v, none]) for v in stats),
                                                 np.concatenate([np.zeros(len(contexts), np.int64), follows])], notes)
        return write

    def write_words(bucket: int, columns: list) -> pa.RecordBatch:
        (keys,), values = grouped(columns[:1], columns[1:6], [np.add] * 5)
        return pa.RecordBatch.from_pylist([{
            "bucket": bucket, "path": write_packed(folder, keys, values), "follows": int(values[4].sum()),
            "counts": _counts_of_counts(values[4]).tolist(), "runs": columns[6].tobytes().decode().splitlines()}], files)

    files = pa.schema([("bucket", pa.int64()), ("path", pa.string()), ("follows", pa.int64()),
                       ("counts", pa.list_(pa.int64())), ("runs", pa.list_(pa.string()))])
    counted = texts.mapInArrow(count_runs, SCATTERED)
    for k in range(order, 1, -1):
        counted = gathered(counted, [*[np.uint64] * k, np.int64, np.uint8], write_runs(k), SCATTERED, _unpacked)
    words = gathered(counted, [np.uint64, *[np.int64] * 5, np.uint8], write_words,
                     "bucket long, path string, follows long, counts array<long>, runs array<string>",
                     _unpacked).collect()
    notes = [json.loads(x) for r in words for x in r.runs]
    total = lambda rows: np.sum([*rows, [0] * 4], axis=0)
    runs = []
    for k in range(2, order + 1):
        mine = [x for x in notes if x["order"] == k]
        contexts = PackedTable({x["bucket"]: x["contexts"] for x in mine}, n, 4) if k > 2 else None
        runs.append(Runs(PackedTable({x["bucket"]: x["path"] for x in mine}, n, 1), contexts,
                         discounts(total(x["counts"] for x in mine))))
    follows, by_follows = sum(r.follows for r in words), total(r.counts for r in words)
    vocabulary = sum(r.words for r in numbered)
    d = discounts(by_follows)
    several = vocabulary - by_follows[0] - by_follows[1]
    left_over = (d[1] * by_follows[0] + d[2] * by_follows[1] + d[3] * several) / follows if follows else 1.0
    return NgramModel(runs, numbers, PackedTable({r.bucket: r.path for r in words}, n, 5),
                      sum(r.tokens for r in numbered), vocabulary, follows, d, float(left_over))


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Train a model of runs of ``order`` words on the rows that aren't ``held_out`` and score all.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored, and
    a null condition counts as false.  Words are runs of anything but ASCII
    white space, with A-Z lower-cased; a null or empty text is an end mark
    alone.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` (log10
    probability by single words, each count raised by one) and ``score`` (by
    the model), one row per row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit_ngram_model(docs.filter(~F.col("held_out")), order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], FOLDED):
                found, n = model.score(block), len(block.bounds) - 1
                part = batch.slice(block.first_row, n)
                columns = {"doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": found["n_tokens"],
                           "n_known": found["n_known"], "train_tokens": np.full(n, model.tokens),
                           "base_score": found["base_score"], "score": found["score"]}
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    return docs.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")
