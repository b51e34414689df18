"""Renamed columns, changed key ranges and message templates against plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loadaudit.operators import joblog as L
from loadaudit.operators.billing import compare_status
from loadaudit.operators.compare import changed_ranges
from loadaudit.operators.loganalytics import error_templates
from loadaudit.plans import joblog


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_changed_ranges(spark):
    rnd = random.Random(2)
    old = [(rnd.randrange(-300, 3000), rnd.choice([None, 1, 2]), rnd.choice([None, 1, 2])) for _ in range(3000)]
    new = [r for r in old if r[0] % 97] + [r for r in old if r[0] % 89 == 0]
    new = [(k, b, a) if k % 83 == 0 else (k, a, b) for k, a, b in new]
    counts, want = [Counter(old), Counter(new)], {}
    for first in {k // 10 * 10 for k, *_ in old}:
        here = [{r: n for r, n in c.items() if r[0] // 10 * 10 == first} for c in counts]
        keys = {k for k in range(first, first + 10) if {r: n for r, n in here[0].items() if r[0] == k}
                != {r: n for r, n in here[1].items() if r[0] == k}}
        if keys:
            want[first] = (sum(here[0].values()), sum(here[1].values()), len(keys))
    a, b = (spark.createDataFrame(rows, "k long, a int, b int") for rows in (old, new))
    assert {r.first_key: tuple(r)[1:] for r in changed_ranges(a, b, "k", 10).collect()} == want
    assert changed_ranges(a, a.orderBy("b"), "k", 10).count() == 0


def test_rows_stay_in_place_for_a_few_changed_ranges(spark, capsys):
    old = spark.range(2_000_000).withColumn("a", F.col("id") % 7)
    found = changed_ranges(old, old.filter("id % 400000 <> 5"), "id", 1000)
    capsys.readouterr()
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(k * 400_000, 1000, 999, 1) for k in range(5)]


def test_error_templates(spark):
    rnd, rows = random.Random(3), []
    for i in range(600):
        e = rnd.choice("123")
        message = rnd.choice([f"Table t{i} not found", f"Quota of  user {rnd.choice(['kim', 'lee', *'abcdefghijklmnopqrstuvwxyz'])} exceeded\t{i} times now",
                              "deadlock", f"{i} {i} rows", " \n", None, "rare " + "".join(rnd.choices("xyz", k=6))])
        rows.append((f"p{i % 40}", i // 3, "99" if i % 7 else "00", e, message))
    calls = [(p, r, e, m, re.findall(r"[^ \t\r\n]+", m or "")) for p, r, code, e, m in rows if code == "99"]
    calls = [c for c in calls if c[4]]
    total, have = Counter(c[2] for c in calls), Counter((c[2], i, w) for c in calls for i, w in enumerate(c[4]))
    want = {}
    for p, r, e, m, words in calls:
        out = []
        for i, w in enumerate(words):
            n = have[e, i, w]
            w = w if not re.search("[0-9]", w) and n >= 2 and n * 20 >= total[e] else "<*>"
            if w != "<*>" or out[-1:] != ["<*>"]:
                out.append(w)
        want.setdefault((e, " ".join(out)), []).append((p, r, m))
    df = spark.createDataFrame(rows, "program_id string, run_start int, result_code string, error_no string, raw_error_msg string")
    got = {(r.error_no, r.template): r for r in error_templates(df).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert (r.calls, r.runs, r.programs) == (len(want[k]), len({x[:2] for x in want[k]}), len({x[0] for x in want[k]}))
        assert r.example in {x[2] for x in want[k]}


def test_compare_status(spark):
    schema = "bill_no long, product_code string, mgmt_no long, customer_no long, member_no long, last_installment long, paid_off int, hold_code string"
    old = spark.createDataFrame([(1, "a", 1, 5, 5, 3, 0, None), (2, "a", 1, 5, 5, 3, 0, "A"), (3, "a", 1, 5, 5, 3, 0, None)], schema)
    new = spark.createDataFrame([(1, "a", 1, 5, None, 3, 0, None), (2, "a", 1, 5, None, 4, 0, None), (4, "a", 1, 5, 5, 7, 1, None)], schema)
    got = {r.bill_no: tuple(r)[3:] for r in compare_status(old, new, ["member_no"]).collect()}
    assert got == {2: ("changed", ["hold_code", "last_installment"], 3, 4, 0, 0, "A", None),
                   3: ("old_only", [], 3, None, 0, None, None, None), 4: ("new_only", [], None, 7, None, 1, None, None)}
    assert compare_status(old, old).count() == 0


def test_method_compare(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored, events = joblog._stored(spark, folder), joblog._events(spark, folder)
    one, two = ({(r.program_id, r.run_start): r.asDict() for r in f(stored, events).collect()}
                for f in (L.incremental_merge, L.buffered_flush))
    want = {k: sorted(c for c in r if r[c] != two[k][c]) for k, r in one.items() if r != two[k]}
    got = {(r.program_id, r.run_start): r.differences for r in joblog.log_method_compare(spark, folder).collect()}
    assert got == want and want
