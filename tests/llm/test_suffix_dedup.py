"""Removed strings against a brute-force version over all windows of bytes."""

import random
from collections import Counter

from loadaudit.llm import suffix_dedup
from loadaudit.llm.suffix_dedup import COVER, PERIOD, WINDOW, remove_repeated_strings


def expected(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p:p + WINDOW] for _, b in data for p in range(len(b) - WINDOW + 1))
    out = []
    for i, b in data:
        gone = bytearray(len(b) + 1)
        for p in range(len(b) - WINDOW + 1):
            if seen[b[p:p + WINDOW]] > 1:
                gone[p:p + WINDOW] = b"\1" * WINDOW
        spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(b)))
        out.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return Counter(out)


def made_up_texts(seed):
    rnd = random.Random(seed)
    noise = lambda n: "".join(rnd.choices("abcdefgh é한\n", k=n))
    passages = [noise(rnd.choice([100, 170, 190, 199, 200, 205, 400, 900])) for _ in range(25)]
    exact = "".join(rnd.choices("xyz", k=WINDOW))  # of one window, and of one byte less
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 1000), (4, "ab" * 100 + "a"), (5, exact), (6, "q" + exact + "r"),
            (7, noise(500) + exact[1:])]
    for _ in range(150):
        rows.append((len(rows), "".join(noise(rnd.randrange(300)) + rnd.choice(passages) for _ in range(rnd.randrange(4)))))
    return rows + [(900 + k, rows[20][1]) for k in range(25)] + [(None, noise(700)), (5, rows[30][1])]


def test_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_all_windows(spark):
    rows = made_up_texts(3)
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(7)
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(df).collect())
    assert got == expected(rows)


def test_long_texts_are_read_in_pieces(spark):
    rnd = random.Random(9)
    size = suffix_dedup.PIECE_BYTES
    long = "".join(rnd.choices("abcdefghij", k=2 * size + 500))
    passage = long[size - 300:size + 150]  # across the end of the first piece
    rows = [(1, long), (2, "".join(rnd.choices("klmn", k=77)) + passage), (3, long[2 * size + 100:2 * size + 350])]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated_strings(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (700, 2), 2: (450, 1), 3: (250, 1)}


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
