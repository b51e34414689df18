"""Importance resampling and the radix sort against plain Python."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from loadaudit.llm import importance
from loadaudit.llm.importance import resample_by_importance
from loadaudit.llm.radix import radix_ranks


def features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target):
    s = Counter(b for _, t in docs for b in features(t)[1])
    t = Counter(b for x in target for b in features(x)[1])
    ns, nt = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out, able = {}, []
    for i, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * ns / ((s[b] + 1) * nt))) for b in found)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:5 * len(able) // 100], 1):
        out[i][3] = rank
    return out


def made_up(seed, n):
    rnd = random.Random(seed)
    words = ["The", "the", "a1", "ÉTÉ", "été", "x", "한국", "Zebra"] + [f"w{k}" for k in range(60)]
    texts = [rnd.choice([" ", "-", "\n ", "_"]).join(rnd.choices(words, k=rnd.choice([0, 3, 19, 20, 21, 60])))
             for _ in range(n)]
    return list(enumerate(texts, -5)) + [(n, None), (n + 1, ""), (n + 2, "word " * 3000)]


@pytest.mark.parametrize("at_once", [1 << 16, 7])
def test_features_of_long_texts(monkeypatch, at_once):
    monkeypatch.setattr(importance, "_WORDS_AT_ONCE", at_once)
    for _, text in made_up(1, 300):
        assert sorted(b for _, f in importance._features(text, 10_000) for b in f) == sorted(features(text)[1])


def test_equals_plain_python(spark):
    docs, target = made_up(1, 700), [t for _, t in made_up(2, 40)]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, row int, score string")
    got = resample_by_importance(df.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: list(r)[1:] for r in got.collect()}
    assert got == expected(docs, target)
    assert sum(v[3] is not None for v in got.values()) > 10


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text)] * 20 + [(7, text)] * 20, "doc_id long, text string")
    target = spark.createDataFrame([(text,)], "text string")
    got = resample_by_importance(docs, target, percent=50).collect()
    assert len(got) == 40 and sorted(r.rank for r in got if r.rank) == list(range(1, 21))
    assert resample_by_importance(docs.limit(0), target).count() == 0
    assert resample_by_importance(docs, target.limit(0)).count() == 40


def test_radix_ranks(spark):
    rnd = random.Random(4)
    big = [-(1 << 63), (1 << 63) - 1, 0, -1]
    rows = [(k, rnd.choice([*big, rnd.randrange(-9, 9)]), rnd.randrange(-2000, 2000)) for k in range(3000)]
    rows += [(3000 + k, 5, 5) for k in range(900)]  # a large group of equal keys
    got = {r.id: r.rank for r in radix_ranks(spark.createDataFrame(rows, "id long, a long, b long"), "id", ["a", "b"]).collect()}
    assert sorted(got.values()) == list(range(1, len(rows) + 1))
    by_rank = sorted(rows, key=lambda r: got[r[0]])
    assert [r[1:] for r in by_rank] == sorted(r[1:] for r in rows)
    same = radix_ranks(spark.createDataFrame([(1, 3), (2, 3)], "id long, a long"), "id", ["a"]).collect()
    assert sorted(r.rank for r in same) == [1, 2]
