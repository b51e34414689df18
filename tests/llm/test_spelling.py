"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from loadaudit.llm import spelling
from loadaudit.llm.spelling import group_spellings, near_words, one_letter_apart


def variants(word, letters):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts):
    fold = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", fold(t or "")))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    letters, out = {c for w in n for c in w}, {}
    for w in n:
        near = [v for v in variants(w, letters) if v in n]
        form = min(near, key=lambda v: (-n[v], v), default=None)
        out[w] = [form if form and n[form] >= 5 * n[w] else None, len(near)]
    rows = set()
    for w, (form, near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.add((w, form, root, n[w], near, n[form] if form else None))
    return rows


def made_up(seed):
    rnd = random.Random(seed)
    parts = ["th", "in", "er", "an", "é", "ÿ", "a", "ou"]
    words = ["".join(rnd.choices(parts, k=rnd.choice([3, 4, 5]))) for _ in range(150)]
    words += ["anananan", "nananana", "É" * 7, "é" * 7, "a" * 300, "a" * 301, "a" * 302]
    for w in list(words):
        words += rnd.sample(sorted(variants(w, "aeé")), 3)
    often = [rnd.choice([1, 2, 5, 6, 30, 31, 160, 900]) for _ in words]
    texts = [None, "", "한국어 text Ω", "A" * 5]
    for _ in range(300):
        texts.append(rnd.choice([" ", "1", "한", "_", "\n"]).join(
            w.upper() if w.isascii() and rnd.random() < .1 else w for w in rnd.choices(words, often, k=200)))
    return texts + ["chainz " * 5 + "chainzy " * 30 + "CHAINZYX " * 200]  # one form leads to the next


def test_equals_all_pairs(spark):
    texts = made_up(5)
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, path string").repartition(6)
    got = [tuple(r) for r in group_spellings(df).collect()]
    want = expected(texts)
    assert len(got) == len(set(got)) and set(got) == want
    assert sum(r[1] is not None for r in want) > 40 and any(r[1] and r[1] != r[2] for r in want)


def test_many_words_of_equal_letters_in_one_path(spark):
    rnd = random.Random(1)
    words = {"".join(rnd.sample("abcdefgh", 8)) for _ in range(2000)}
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    assert near_words(df).count() == 0  # anagrams are never one letter apart
    more = df.unionByName(spark.createDataFrame([("abcdefg", 2), ("abcdefgh", 2), ("abcdefghh", 9)], df.schema)).distinct()
    got = {r.word: (r.n_near, r.form) for r in near_words(more.groupBy("word").agg({"n": "max"}).toDF("word", "n")).collect()}
    assert got["abcdefgh"] == (2, "abcdefghh") and got["abcdefg"][1] == "abcdefgh"


def test_one_letter_apart():
    rnd = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(rnd.choices("ab", k=rnd.randrange(6, 9))) for _ in "ab")
        assert one_letter_apart(a.encode(), b.encode()) == (b in variants(a, "ab"))


def test_empty_table(spark):
    docs = spark.createDataFrame([(None,), ("few words",)], "text string")
    assert group_spellings(docs).count() == 0 and group_spellings(docs.limit(0)).count() == 0
