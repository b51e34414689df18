"""Phrases against a plain longest-match parse; languages of held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from loadaudit.llm import language_id
from loadaudit.llm.language_id import PhraseCounter, identify_languages


def plain_parse(text, sample):
    at = phrases = 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        at, phrases = at + n, phrases + 1
    return phrases


def test_phrases_are_longest_matches():
    rnd = random.Random(0)
    sample = "".join(rnd.choice("aab bcd") for _ in range(600)).encode()
    texts = ["".join(rnd.choice("aabbcd xé") for _ in range(rnd.randrange(1, 400))).encode() for _ in range(50)]
    pieces, lengths, text = language_id._pieces(texts)
    got = np.bincount(text, PhraseCounter(sample).count(pieces, lengths), len(texts))
    clean = lambda t: language_id._letters(np.frombuffer(t, np.uint8)).tobytes()
    assert got.tolist() == [plain_parse(clean(t), clean(sample)) for t in texts]


def test_held_out_languages(spark):
    rnd = random.Random(1)
    syllables = {"aa": ["ba", "lo", "mi", "ter"], "bb": ["sch", "ung", "ter", "ei"], "cc": ["ба", "ло", "ту", "ми"]}

    def text(lang, n):
        return " ".join("".join(rnd.choices(syllables[lang], k=rnd.randrange(1, 4))) for _ in range(n))
    rows = [(i, text(lang, rnd.randrange(5, 80)), lang) for i, lang in enumerate(rnd.choices(list(syllables), k=300))]
    rows += [(900, None, "aa"), (901, "12 — ?!", "bb"), (902, "", None), (903, text("cc", 30_000), None), (None, "balomi", "zz")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(df.repartition(4), F.col("doc_id") % 3 == 1).collect()}
    held = [(got[i].lang_pred, lang) for i, _, lang in rows[:300] if i % 3 == 1]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    assert got[903].lang_pred == "cc" and all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert len(got) == len(rows) and got[None].lang_pred in syllables


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(df, F.lit(False)).collect()] == ["und"]
    assert identify_languages(df.limit(0), F.lit(False)).count() == 0


def test_every_language_is_learned(spark):
    """Also with many languages, long first texts and many rows without text."""
    rnd = random.Random(2)
    words = {f"l{k:02}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyzéß", k=6)) for _ in range(30)] for k in range(40)}

    def text(lang, n):
        return " ".join(rnd.choices(words[lang], k=n))
    rows = [(k * 10 + i, text(lang, 3_000 if k % 2 or i else 20), lang)
            for k, lang in enumerate(words) for i in range(3)]
    rows += [(1_000 + i, [None, "", "12"][i % 3], "rare") for i in range(900)] + [(5_000, "zyx " * 20_000, "rare")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.language_samples(df, F.lit(True))
    assert set(samples) == {*words, "rare"}
    limit = language_id.ALL_SAMPLES_BYTES // 41
    assert all(limit - 5 <= len(s) <= limit + 3 for s in samples.values())
    asked = [(9_000 + k, text(lang, 20), None) for k, lang in enumerate(words)]
    got = {r.doc_id: r.lang_pred for r in identify_languages(df.union(spark.createDataFrame(asked, df.schema)), F.lit(False)).collect()}
    assert [got[9_000 + k] for k in range(40)] == list(words)
