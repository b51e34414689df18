"""Components of near-duplicate documents against a comparison of all pairs."""

import random
import re

import numpy as np

from loadaudit.llm import ngram_join
from loadaudit.llm.ngram_join import ngram_jaccard_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and 100 * len(x & y) >= 80 * len(x | y) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {(i, len(sets[i]), label[i]) for i in sets}


def made_up_texts(seed):
    """Random texts with edited copies, so that similarities lie around the limit."""
    rnd = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One TWO"), (5, "one"), (6, "É é\x00x " * 9),
            (7, "w" * 200_000), (8, "w" * 200_000 + " v")]
    for family in range(25):
        base = [f"w{rnd.randrange(4000)}" for _ in range(rnd.choice([5, 9, 30, 120, 700]))]
        for _ in range(rnd.choice([1, 2, 5, 14])):
            words = list(base)
            for _ in range(rnd.randrange(0, max(2, len(base) // 22))):
                words[rnd.randrange(len(words))] = f"x{rnd.randrange(9)}"
            rows.append((len(rows), " ".join(words)))
    return rows


def test_equals_all_pairs(spark):
    rows = made_up_texts(1)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, size int")
    got = {tuple(r) for r in ngram_jaccard_components(df.repartition(5)).collect()}
    assert got == expected(rows)
    assert len({c for _, _, c in got}) < len(got) - 20


def test_large_regions_are_tiled(spark, monkeypatch):
    rows = made_up_texts(2)
    monkeypatch.setattr(ngram_join, "TILE", 3)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_jaccard_components(df).collect()} == expected(rows)


def test_empty_table_and_missing_ids(spark):
    assert ngram_jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "q r s t u v")]
    got = sorted(ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert [r.component_id for r in got] == [1, 1, None, None]


def test_minima_and_tree_bound_every_pair():
    rng = np.random.default_rng(0)
    for high in (3, 40):
        counts = rng.integers(0, high, (300, ngram_join.GROUPS)).astype(np.uint32)
        want = np.minimum(counts[:, None, :8], counts[None, :, :8]).sum(2)
        assert (ngram_join.summed_minima(counts[:, :8], counts[:, :8]) == want).all()
        counts[150:] = counts[:150]
        tree = ngram_join.PackedRTree(counts, counts.sum(1).astype(np.int64))
        for lo in range(0, 300, ngram_join.LEAF):
            mine, (at, _) = tree.order[lo:lo + ngram_join.LEAF], tree.partners(slice(lo, lo + ngram_join.LEAF))
            assert {(i + 150) % 300 for i in mine} <= set(tree.order[at])
