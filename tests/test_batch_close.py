"""Batch days and rerun plans of made-up runs and jobs against plain Python."""

import random
from datetime import datetime, timedelta

from loadaudit.operators.jobdef import rerun_plan
from loadaudit.operators.loganalytics import batch_day_close

DAY = datetime(2026, 2, 26)
ATTRS = "application string, job_group string, job_name string, attribute string, value string"


def test_batch_day_close(spark):
    rnd, rows = random.Random(5), []
    for i in range(300):
        start = DAY + timedelta(minutes=i)
        base = rnd.choice([f"{DAY + timedelta(days=rnd.randrange(9)):%Y%m%d}", "20260230", "2026031", None, "2026030\u0661"])
        rows.append((f"p{rnd.randrange(40)}", start, rnd.choice([None, DAY + timedelta(hours=rnd.randrange(4))]), base,
                     rnd.choice("YYN"), rnd.choice(["00", "00", "99", "01"])))
    rows.append(("alone", DAY, DAY, "20250101", "N", "00"))
    real = {f"{DAY + timedelta(days=d):%Y%m%d}" for d in range(9)} | {"20250101"}
    runs = {}
    for p, start, end, base, finished, code in rows:
        if base in real:
            runs.setdefault(p, {}).setdefault(base, []).append((start, end, finished, code))
    want = {}
    for p, days in runs.items():
        d = datetime.strptime(min(days), "%Y%m%d")
        while f"{d:%Y%m%d}" <= max(days):
            mine = days.get(f"{d:%Y%m%d}", [])
            ends = [e for _, e, f, c in mine if e and f == "Y" and c == "00"]
            state = "done" if ends else "missing" if not mine else "failed" if max(mine)[3] == "99" else "open"
            want.setdefault(f"{d:%Y%m%d}", []).append((p, state, min(ends, default=None)))
            d += timedelta(days=1)
    got = {r.base_date: r for r in batch_day_close(spark.createDataFrame(
        rows, "program_id string, run_start timestamp_ntz, run_end timestamp_ntz, base_date string, finished string, "
              "result_code string")).collect()}
    assert got.keys() == want.keys() and len(got) == 10
    for day, programs in want.items():
        r, done = got[day], [(t, p) for p, s, t in programs if s == "done"]
        at = max((t for t, _ in done), default=None)
        assert r.due == len(programs) and r.last_done_at == at
        assert (r.done, r.failed, r.open, r.missing) == tuple(
            sum(s == state for _, s, _ in programs) for state in ("done", "failed", "open", "missing"))
        assert r.last_program == min((p for t, p in done if t == at), default=None)
        assert r.waits_for == sorted(p for p, s, _ in programs if s != "done")


def test_rerun_plan(spark):
    # a failed; b and c wait for it, d for both. x fails with y on its cycle, and z behind it. k is done.
    jobs = "abcdxyzk"
    edges = [("b", "a"), ("c", "b"), ("d", "a"), ("d", "c"), ("d", "k"), ("x", "y"), ("y", "x"), ("z", "y"), ("a", "k")]
    rows = [("A", "G", j, "CMDLINE", f"ksh run.sh P{j} d T{j}") for j in jobs if j != "c"]
    rows += [("A", "G", "b", "cmdline", "ksh run.sh Q d  S"), ("A", "G", "c", "CMDLINE", "ksh run.sh P")]
    rows += [("A", "G", a, "INCOND", f"{b}-OK ODAT AND") for a, b in edges]
    attrs = spark.createDataFrame(rows * 2, ATTRS)
    outcomes = [("a", "99", "Y"), ("a", "00", "Y"), ("c", "00", "N"), ("x", "99", "N"), ("k", "00", "Y"), ("b", None, None)]
    status = lambda rows: spark.createDataFrame(rows, "job_name string, last_result_code string, last_finished string")
    got = {r.job_name: tuple(r)[1:] for r in rerun_plan(attrs, status(outcomes)).collect()}
    assert got == {"a": (True, 0, ["Ta"]), "b": (False, 1, ["S", "Tb"]), "c": (True, 2, []), "d": (False, 3, ["Td"]),
                   "x": (True, None, ["Tx"]), "y": (False, None, ["Ty"]), "z": (False, None, ["Tz"])}
    assert rerun_plan(attrs, status(outcomes[4:])).isEmpty()
