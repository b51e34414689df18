"""Counts against plain Python; probabilities that add up; a gain over single words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loadaudit.llm.language_model import fit_ngram_model, score_texts
from loadaudit.llm.words import FOLDED, blocks


def made_up_texts(n, seed):
    """Sentences in which a word largely decides the next one."""
    rnd, out = random.Random(seed), []
    for _ in range(n):
        w, text = rnd.randrange(60), []
        for _ in range(rnd.randrange(40)):
            text.append(rnd.choice(["w", "W"]) + str(w))
            w = (w * 7 + rnd.choice([1, 1, 1, 2, rnd.randrange(60)])) % 60
        out.append(" ".join(text))
    return out


def test_scores(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts(500, 1))] + [(500, None), (501, "never seen"), (502, "")]
    df = spark.createDataFrame([(i, t, 0.0) for i, t in rows], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in score_texts(df.repartition(5), F.col("doc_id") % 5 == 1).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, t in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 1, len(t), n)
        assert r.n_known == sum(counts[w] > 0 for w in t)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert r.score <= 0 and math.isfinite(r.score)
    held = [r for r in got.values() if r.held_out and r.doc_id < 500]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_probabilities_add_up(spark):
    texts = made_up_texts(200, 2)
    model = fit_ngram_model(spark.createDataFrame([(t,) for t in texts], "text string"), 2)
    vocabulary = sorted({w for t in texts for w in t.lower().split()})
    assert model.vocabulary == len(vocabulary) + 1

    def log_p(*texts):
        return np.concatenate([model.score(b)["score"] for b in blocks(pa.array(texts), FOLDED)])
    for context in ("w1", "w33", "unheard-of"):
        end, before = log_p(context), None
        # p(w | context) * p(end | w) is the score's last part; divide out what is known from shorter texts.
        after = log_p(*[f"{context} {w}" for w in [*vocabulary, "unknown"]])
        last = log_p(*vocabulary, "unknown") - np.array([log_first(model, w) for w in [*vocabulary, "unknown"]])
        first = log_first(model, context)
        total = (10 ** (after - last - first)).sum() + 10 ** (end[0] - first)
        assert abs(total - 1) < 1e-9


def log_first(model, word):
    """log10 of the probability that a text begins with ``word``."""
    return np.log10(model.probabilities(next(blocks(pa.array([word]), FOLDED)))[0][0])


def test_longer_contexts(spark):
    """Probabilities after two words add up, and tell what one word before can't."""
    texts = made_up_texts(200, 3) + ["a x c", "b x d"] * 20
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = fit_ngram_model(df.repartition(3), 3)
    vocabulary = sorted({w for t in texts for w in t.lower().split()})

    def after(context):
        """The probability of each word, an unknown one and the end after ``context``."""
        at = len(context.split())
        p = {w: model.probabilities(next(blocks(pa.array([f"{context} {w}"]), FOLDED)))[0][at]
             for w in [*vocabulary, "unknown"]}
        return p | {None: model.probabilities(next(blocks(pa.array([context]), FOLDED)))[0][at]}
    for context in ("a x", "w1 w8", "w5 unheard-of", "unheard-of w5", "w3", "w2 w15 w46"):
        assert abs(sum(after(context).values()) - 1) < 1e-9, context
    assert after("a x")["c"] > 0.9 > 0.1 > after("a x")["d"]
    scores = [{r.doc_id: r.score for r in score_texts(df, F.lit(False), k).collect()} for k in (2, 3, 4)]
    assert scores[1][200] > scores[0][200] + 0.2 and scores[2][200] > scores[0][200] + 0.2


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = score_texts(df, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0), (0, 0)]
    assert score_texts(df.limit(0), F.lit(False)).count() == 0


def plain_model(texts, order):
    """Modified Kneser-Ney by dictionaries of whole runs of words; returns the probability of a run's last word."""
    runs = Counter()
    for t in texts:
        words = ["<s>"] * (order - 1) + t + ["</s>"]
        runs.update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
    levels = [runs]
    while len(next(iter(levels[0]))) > 1:  # shorter runs count by the different words before them
        levels.insert(0, Counter(r[1:] for r in levels[0]))
    take = []
    for counts in levels:
        n = [sum(c == k for c in counts.values()) for k in range(1, 5)]
        y = n[0] / max(1, n[0] + 2 * n[1])
        take.append([0.0] + [min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else k / 2 for k in (1, 2, 3)])
    after = {}
    for counts in levels:
        for run, c in counts.items():
            after.setdefault(run[:-1], []).append(c) if len(run) > 1 else after.setdefault((), []).append(c)
    vocabulary = len(levels[0])

    def probability(run):
        p = 1 / (vocabulary + 1)
        for k in range(1, order + 1):
            part, d = tuple(run[-k:]), take[k - 1]
            seen = after.get(part[:-1])
            if seen:
                c = levels[k - 1][part]
                p = (c - d[min(c, 3)] + sum(d[min(x, 3)] for x in seen) * p) / sum(seen)
        return p
    return probability


def test_scores_equal_a_plain_model(spark):
    rows = list(enumerate(made_up_texts(300, 4))) + [(300, None), (301, "never seen w1"), (302, "w1 " * 20_000), (7, "w2 w3"), (7, "w2 w3")]
    words = [(i, (t or "").lower().split()) for i, t in rows]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), F.col("doc_id") % 5 == 1, 3)
    p = plain_model([w for i, w in words if i % 5 != 1], 3)
    want = []
    for i, w in words:
        w = ["<s>", "<s>", *w, "</s>"]
        want.append((i, sum(math.log10(p(w[k - 2:k + 1])) for k in range(2, len(w)))))
    found = sorted((r.doc_id, r.score) for r in got.collect())
    assert [i for i, _ in found] == [i for i, _ in sorted(want)]
    assert all(math.isclose(a, b, rel_tol=1e-9) for (_, a), (_, b) in zip(found, sorted(want)))
