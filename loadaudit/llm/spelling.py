"""Spelling variants among a corpus's words, found in a trie of letter counts.

A word's letters fall into ``GROUPS`` groups.  Words are arranged in a trie by
how often they have letters of the first group, the second, and so on.  One
inserted, deleted or replaced letter raises one count by at most one and lowers
one by at most one, so the near words of a word lie at the ends of those paths
that leave its own counts by a surplus and a deficit of one each.  A depth-first
search follows them and compares the words it ends at letter by letter.

The top of the trie, down to subtrees of a bounded number of words, is small and
known to all tasks.  There every word finds the subtrees that it must search,
and Spark brings these together with the words that search them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import buckets
from loadaudit.llm.tables import stored

GROUPS = 16
SUBTREE_WORDS = 20_000
_LEAF_WORDS = 16           # so few words are compared without going further down
_COMPARED = 1 << 20        # pairs looked at in one step
_COUNTED_WORDS = 1 << 20   # different words that a task holds before it sends their counts
#: In ISO 8859-1 every letter is one byte; characters beyond it become question marks.
_LETTERS = re.compile(rb"[a-z\xC0-\xFF]+")


def count_words(texts: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` with so many letters and occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def send():
            long = {w.decode("latin-1"): n for w, n in seen.items() if len(w) >= min_letters}
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                # Of bytes, lower() folds A-Z only.
                seen.update(_LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(seen) > _COUNTED_WORDS:
                    yield send()
                    seen.clear()
        yield send()

    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _counts(words: list[bytes]) -> np.ndarray:
    """Letters of each group by word.  Letters 16 places apart share a group."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64) % GROUPS
    row = np.repeat(np.arange(len(words)), sizes)
    found = np.bincount(row * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.minimum(found, 255).astype(np.uint8)  # a cut count differs by no more than the full one


def _reached(trie: np.ndarray, depths: np.ndarray, leaf: int, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Depth-first search for all words at once: ranges of the trie's sorted rows, and the words that reach them.

    A row of ``trie`` is a path of ``depths`` counts.  The search ends at a path's end or at ``leaf`` rows.
    """
    trie, counts = trie.astype(np.int16), counts.astype(np.int16)
    every = np.arange(len(counts))
    todo = [(0, len(trie), 0, every, np.ones(len(every), bool), np.ones(len(every), bool))] if len(trie) else []
    while todo:
        lo, hi, level, words, surplus, deficit = todo.pop()
        if hi - lo <= leaf or level == depths[lo]:
            yield lo, hi, words
            continue
        column = trie[lo:hi, level]
        starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        own = counts[words, level]
        for a, b in zip(starts, [*starts[1:], hi - lo]):
            more = column[a] - own
            ok = np.flatnonzero((more == 0) | (more == 1) & surplus | (more == -1) & deficit)
            if len(ok):
                more = more[ok]
                todo.append((lo + a, lo + b, level + 1, words[ok], surplus[ok] & (more < 1), deficit[ok] & (more > -1)))


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) != 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:]


def _near_in_subtree(table: pa.Table) -> pa.Table:
    """For each word the number of its near words in one subtree, and the most frequent of them."""
    words = [w.encode("latin-1") for w in table["word"].to_pylist()]
    n, counts = table["n"].to_numpy(), _counts(words)
    members = np.flatnonzero(table["member"].to_numpy(zero_copy_only=False))
    members = members[np.lexsort(counts[members].T[::-1])]
    # One edit leaves the first or the last three of six letters as they are.
    ends = np.array([[int.from_bytes(w[:3]), int.from_bytes(w[-3:])] for w in words], np.int64).reshape(-1, 2)
    found: dict[int, list] = {}
    for lo, hi, queries in _reached(counts[members], np.full(len(members), GROUPS), _LEAF_WORDS, counts):
        here = members[lo:hi]
        step = max(1, _COMPARED // len(here))
        for k in range(0, len(queries), step):
            some = queries[k:k + step]
            alike = (ends[some, None] == ends[here]).any(axis=2)
            for i, j in zip(*(x.tolist() for x in np.nonzero(alike))):
                i, j = some[i], here[j]
                if one_letter_apart(words[i], words[j]):
                    best = (-n[j], words[j])
                    had = found.setdefault(i, [0, best])
                    had[0] += 1
                    had[1] = min(had[1], best)
    at = list(found)
    return pa.table({"word": pa.array([words[i].decode("latin-1") for i in at], pa.string()),
                     "n_near": pa.array([found[i][0] for i in at], pa.int64()),
                     "form_n": pa.array([-found[i][1][0] for i in at], pa.int64()),
                     "form": pa.array([found[i][1][1].decode("latin-1") for i in at], pa.string())})


def _subtrees(words: DataFrame, limit: int) -> list[bytes]:
    """The shortest paths below which no more than ``limit`` words lie, and whole paths that more words share."""
    nodes = words.select("path", F.explode(F.sequence(F.lit(1), F.lit(GROUPS))).alias("depth")).groupBy(
        F.expr("substring(path, 1, depth)").alias("node")).agg(F.count(F.lit(1)).alias("words"))
    large = F.col("words") > limit
    ends = nodes.filter(~large | (F.length("node") == GROUPS)).withColumn("parent", F.expr("substring(node, 1, length(node) - 1)"))
    parents = nodes.filter(large).select(F.col("node").alias("parent"))
    below = ends.join(parents, "parent", "left_semi").select("node")
    return sorted(bytes(r.node) for r in below.unionByName(ends.filter(F.length("node") == 1).select("node")).collect())


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words (``word``, ``n``) that has near words: ``n_near``, and the most frequent as ``form`` with its ``form_n``."""
    def with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = _counts([w.encode("latin-1") for w in batch["word"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array([p.tobytes() for p in paths], pa.binary())],
                                             ["word", "n", "path"])

    words = stored(words.select("word", "n").mapInArrow(with_paths, "word string, n long, path binary"), "words")
    # About four subtrees for each task, where that makes them smaller.
    limit = min(SUBTREE_WORDS, max(_LEAF_WORDS, words.count() // (4 * buckets(words.sparkSession))))
    nodes = _subtrees(words, limit)
    top = np.frombuffer(b"".join(p.ljust(GROUPS, b"\0") for p in nodes), np.uint8).reshape(-1, GROUPS)
    depths = np.fromiter(map(len, nodes), np.int64, len(nodes))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            counts = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, GROUPS)
            for node, _, some in _reached(top, depths, 0, counts):
                part = batch.take(pa.array(some))
                own = [paths[i].startswith(nodes[node]) for i in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), node), pa.int64()), part["word"], part["n"], pa.array(own)],
                    ["node", "word", "n", "member"])

    met = words.mapInArrow(route, "node long, word string, n long, member boolean").groupBy("node").applyInArrow(
        _near_in_subtree, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.  Each round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_spellings(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The frequent words of all texts, each with the word it is probably a variant of.

    ``docs`` has ``text``; other columns are ignored, a null text has no words.
    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased, that have ``min_letters`` (6 or more) letters and occur
    ``min_count`` times.  Two words are near if one letter is inserted, deleted
    or replaced.  A word's form is its most frequent near word (ties: the first
    in code-point order) if that occurs at least ``times`` as often.  Returns
    ``word``, ``form``, ``root`` (the last of the forms from the word on, the
    word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    if min_letters < 6 or times < 2:
        raise ValueError("words need 6 letters or more, and forms must be at least twice as frequent")
    words = stored(count_words(docs, min_letters, min_count), "word_counts")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    found = stored(near.select("word", F.when(is_form, F.col("form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                               F.when(is_form, F.col("form_n")).alias("form_n")), "spellings")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
