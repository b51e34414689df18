"""Contamination against a word-by-word search."""

import random
import re

import pytest

from loadaudit.llm import decontamination
from loadaudit.llm.decontamination import find_contamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items):
    wins = {}
    for item, text in items:
        w = words(text)
        for p in range(max(1, len(w) - 9)) if w and item is not None else ():
            wins.setdefault(tuple(w[p:p + 10]), set()).add(str(item))
    out = set()
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in wins}:
            for p in range(len(w) - n + 1):
                if tuple(w[p:p + n]) in wins:
                    hit.update(range(p, p + n))
                    found |= wins[tuple(w[p:p + n])]
        out.add((i, len(w), len(hit), tuple(sorted(found))))
    return out


@pytest.mark.parametrize("limit", [10**6, 0])
def test_equals_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
    rnd = random.Random(4)
    word = lambda: rnd.choice(["Ab", "é", "Ü2", "x"]) + str(rnd.randrange(50))
    items = [(k, " ".join(word() for _ in range(rnd.choice([3, 9, 10, 11, 30])))) for k in range(40)]
    items += [(90, None), (91, " -- "), (92, items[5][1]), (None, "a b c d"), (93, items[7][1].upper() + "!")]
    docs = [(0, None), (1, ""), (2, "...")]
    for _ in range(150):
        parts = [rnd.choice([word(), word(), word(), rnd.choice(items[:40])[1]]) for _ in range(rnd.randrange(30))]
        docs.append((len(docs), rnd.choice([", ", "-", "\n"]).join(parts)))
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n_hit int").repartition(4)
    got = find_contamination(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got} == expected(docs, items)
    texts = dict(docs)
    for r in got:
        for first, last in r.spans:
            assert len(words(texts[r.doc_id].encode()[first:last + 1].decode())) <= 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    got = find_contamination(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(2, 0, [])]
    assert find_contamination(none.withColumnRenamed("item_id", "doc_id"), none).count() == 0
