"""Removed passages against a brute-force version over all windows."""

import random
import re

from loadaudit.llm.substring_dedup import remove_repeated_passages


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p:p + 13]), i)
    out = set()
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - 12):
            if first[tuple(w[p:p + 13])] < i:
                gone.update(range(p, p + 13))
        out.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_texts(seed):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "b", "É", "x\x00", " y"]) + str(rnd.randrange(300))
    passages = [[word() for _ in range(rnd.choice([12, 13, 14, 20, 60]))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "same " * 40), (4, "same " * 15 + "end"), (5, "w" * 100_000)]
    for _ in range(120):
        text = []
        for _ in range(rnd.randrange(5)):
            text += [word() for _ in range(rnd.randrange(12))] + rnd.choice(passages)
        rows.append((len(rows) * 7 - 30 if len(rows) > 9 else len(rows), rnd.choice([" ", "\n", " \t "]).join(text)))
    return rows + [(5000 + k, rows[20][1]) for k in range(30)]


def test_equals_all_windows(spark):
    rows = made_up_texts(3)
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_words int").repartition(7)
    got = {tuple(r) for r in remove_repeated_passages(df).collect()}
    assert got == expected(rows)
    assert sum(r[2] for r in got) > 500


def test_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (1, text), (2, text), (2, text)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 0), ("2", 20), ("2", 20), ("None", 0)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
