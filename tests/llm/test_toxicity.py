"""Held-out accuracy of the classifier chain on made-up texts."""

import random

from loadaudit.llm.toxicity import fit_toxicity_chain


def test_chain_learns(spark):
    rnd = random.Random(0)
    insults, threats = ["dolt", "oaf", "cad"], ["perish", "begone"]  # made-up lexicon of the test
    docs, labels = [(9000, None), (9001, ""), (None, "oaf")], [(9001, None, 1), (9000, 0, 0)]
    for i in range(900):
        rude = rnd.random() < 0.3
        threat = rude and rnd.random() < 0.5
        words = [f"w{rnd.randrange(400)}" for _ in range(rnd.randrange(5, 80))]
        words += rnd.choices(insults, k=2) * rude + rnd.choices(threats, k=1) * threat
        rnd.shuffle(words)
        docs.append((i, " ".join(words)))
        if i < 600:
            labels.append((i, int(rude), int(threat)))
        if i >= 600:
            docs[-1] = (i, docs[-1][1].upper())
    df = spark.createDataFrame(docs, "doc_id long, text string")
    chain = fit_toxicity_chain(df, spark.createDataFrame(labels, "doc_id long, rude int, threat int"), ["rude", "threat"])
    got = {r.doc_id: r for r in chain.score(df).collect()}
    assert len(got) == len(docs) and chain.models[1].numFeatures == chain.models[0].numFeatures + 1
    right = 0
    for i, text in docs[3:]:
        if i >= 600:
            has = [any(w in text.lower().split() for w in lexicon) for lexicon in (insults, threats)]
            right += has == [got[i].p_rude >= 0.5, got[i].p_threat >= 0.5]
    assert right >= 0.97 * 300
    assert got[9000].p_rude < 0.5


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    chain = fit_toxicity_chain(df, spark.createDataFrame([], "doc_id long, rude int"), ["rude"])
    assert [r.p_rude for r in chain.score(df).collect()] == [0.0]


def test_chain_equals_its_formula_and_keeps_other_columns(spark):
    import math
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(["oaf", "tree", "lake", "cad", "hill"], k=rnd.randrange(1, 9))) for _ in range(400)]
    rows = [(i, t, f"w{i}", i, i, i, "x") for i, t in enumerate(texts)] + [(500, "hill " * 300_000, "w", 1, 1, 1, "x"), (500, None, "w", 1, 1, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _words string, _counts int, _features int, _probability int, p_rude string")
    labels = spark.createDataFrame([(i, int("oaf" in t), int("oaf" in t and "cad" in t)) for i, t in enumerate(texts)],
                                   "doc_id long, rude int, threat int")
    chain = fit_toxicity_chain(docs, labels, ["rude", "threat"])
    got = chain.score(docs)
    assert got.columns == ["doc_id", "text", "_words", "_counts", "_features", "_probability", "p_rude", "p_threat"]
    first, second = ([*m.coefficients.toArray(), m.intercept] for m in chain.models)
    squash = lambda x: 1 / (1 + math.exp(-x))
    for r in got.collect():
        has = [w in (r.text or "").split() for w in chain.vocabulary]
        p = squash(sum(c for c, h in zip(first, has) if h) + first[-1])
        assert abs(r.p_rude - p) < 1e-9
        assert abs(r.p_threat - squash(sum(c for c, h in zip(second, has) if h) + second[-2] * p + second[-1])) < 1e-9
        assert (r._counts, r._probability) == (1 if r.doc_id == 500 else r.doc_id,) * 2
    assert chain.score(docs.limit(0)).count() == 0
