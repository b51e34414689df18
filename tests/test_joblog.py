import datetime as dt
from pathlib import Path

from conftest import bag
from pyspark.sql import functions as F

from loadaudit.operators import joblog as L
from loadaudit.operators import loganalytics as A
from loadaudit.plans import joblog as plans

PLANS = Path(plans.__file__).parent
EVENTS = ("seq bigint, program_id string, program_name string, target string, step_name string, "
          "base_date string, step_no bigint, run_start string, step_start string, step_end string, "
          "row_count string, error_no string, error_msg string, dml_kind string, round string, "
          "received_at timestamp")
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def call(seq, step, start, end, kind, count, err, pid="MCSAB_001", run="20260101090000", **kw):
    row = dict(seq=seq, program_id=pid, program_name="p", target="DM.sales", step_name=f"s{step}",
               base_date="20251231", step_no=step, run_start=run, step_start=start, step_end=end,
               row_count=count, error_no=err, error_msg=None, dml_kind=kind, round="01",
               received_at=T0 + dt.timedelta(seconds=seq))
    row.update(kw)
    return row


RUN = [
    call(1, 1, "20260101090005", "20260101090010", "D", "5", "0"),
    call(2, 2, "20260101090010", "20260101090140", "I", "100", None),
    call(3, 3, "20260101090140", "20260101090200", "R", "2", "-1"),
    call(4, 999, "20260101090200", "20260101090230", "L", "7", "0"),
]


def events(spark, rows):
    cols = [f.split()[0] for f in EVENTS.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], EVENTS)


def test_hand_worked_run(spark):
    ev = events(spark, RUN)
    detail = {r.seq: (r.elapsed, r.result_code) for r in L.step_detail(ev).collect()}
    assert detail == {1: ("000010", "00"), 2: ("000130", "00"), 3: ("000020", "99"), 4: ("000030", "00")}
    s = L.batch_summary(ev).first()
    assert (s.area, s.subject, s.load_type, s.step_no, s.run_elapsed) == ("DM", "AB", "CHG", "999", "000230")
    assert (s.insert_count, s.delete_count, s.read_count, s.reject_count) == (100, 5, 7, 2)
    assert (s.result_code, s.finished, s.last_seq) == ("00", "Y", 4)


def test_staged_runs(spark):
    two = L.staged_runs(events(spark, RUN[:2])).first()
    assert (two.state, two.step_no, two.run_elapsed, two.insert_count, two.delete_count) == (
        "open", "002", "000140", 100, 5)
    closed = L.staged_runs(events(spark, RUN)).first()
    assert (closed.state, closed.step_no, closed.run_elapsed, closed.reject_count, closed.result_code,
            closed.finished, closed.read_count) == ("closed", "003", "000200", 2, "99", "Y", 0)
    only_close = [call(9, 999, "20260101090200", "20260101090230", "L", "7", "0")]
    assert L.batch_summary(events(spark, only_close)).first().finished == "N"
    assert L.staged_runs(events(spark, only_close)).first().finished == "Y"


def test_classification_and_wrapping(spark):
    ids = ["MIG_X", "AEBCRD1", "WF_C__SA1", "WF_I__SA1", "wisbv_1"]
    rows = [call(i + 10, 1, "20260101090005", "20260101090010", "I", "1", "0", pid=p)
            for i, p in enumerate(ids)]
    rows.append(call(20, 1, "20260101090000", "20260102100000", "I", "1", "0", pid="M25H",
                     run="20260101090000"))
    got = {r.program_id: (r.area, r.subject, r.load_type) for r in A.program_classes(events(spark, rows)).collect()}
    assert got["MIG_X"] == ("MG", "MG", "INI") and got["AEBCRD1"] == ("IF", "CRD", "CHG")
    assert got["WF_C__SA1"] == ("STG", "SA", "CHG") and got["WF_I__SA1"] == ("STG", "SA", "INI")
    assert got["wisbv_1"] == ("DW", "BV", "INI")
    long_run = [r for r in L.step_detail(events(spark, rows)).collect() if r.program_id == "M25H"]
    assert long_run[0].elapsed == "010000"


def test_reject_reasons(spark):
    # Made-up malformed calls, one per check, in check order.
    bad = [
        call(31, 1, "20260101090005", "20260101090010", "I", "1", "0", pid=None),
        call(32, 1, "20260101090005", "20260101090010", "I", "1", "0", run="20260230000000"),
        call(33, 1, "20260101240000", "20260101090010", "I", "1", "0"),
        call(34, 1, "20260101090005", "2026-01-01", "I", "1", "0"),
        call(35, 1, "20260101090005", "20260101090010", "I", "1,204", "0"),
        call(36, 1, "20260101090005", "20260101090010", "I", " 12 ", "0", base_date="202613"),
        call(37, 1, None, None, "x", None, "0", step_no=None),
    ]
    got = {r.seq: r.reason for r in L.rejected_calls(events(spark, bad + bad[:1])).collect()}
    assert got == {31: "program_id", 32: "run_start", 33: "step_start", 34: "step_end",
                   35: "row_count", 36: "base_date"}


def test_incremental_equals_batch_for_any_split(spark):
    ev = events(spark, RUN)
    whole = bag(L.batch_summary(ev).collect())
    for cut in (1, 2, 3):
        first = L.batch_summary(events(spark, RUN[:cut]))
        merged = L.incremental_merge(first, ev)
        assert bag(merged.collect()) == whole
        again = L.incremental_merge(merged, ev)
        assert bag(again.collect()) == whole


def test_late_arrivals_brute_force(spark, sf001):
    calls = plans._calls(spark, sf001).select("seq", "program_id", "run_start", "received_at").collect()
    by_run = {}
    for c in calls:
        by_run.setdefault((c.program_id, c.run_start), []).append(c)
    want = set()
    for cs in by_run.values():
        for c in cs:
            later = [o.received_at for o in cs if o.seq > c.seq]
            if later and min(later) < c.received_at:
                want.add((c.seq, int((c.received_at - min(later)).total_seconds())))
    got = {(r.seq, r.lag_seconds) for r in A.late_arrivals(plans._calls(spark, sf001)).collect()}
    assert got == want


def test_concurrency_brute_force(spark, sf001):
    s = plans.current_summary(spark, sf001).select("run_start", "run_end").collect()
    got = {r.hour_start: r for r in A.concurrency_peak(plans.current_summary(spark, sf001)).collect()}
    iv = [(r.run_start, r.run_end if r.run_end and r.run_end >= r.run_start else r.run_start) for r in s]
    hour = dt.timedelta(hours=1)
    for h in list(got)[:: max(1, len(got) // 40)]:
        active = [x for x in iv if x[0] < h + hour and x[1] >= h]
        pts = [h] + [x[0] for x in active if x[0] >= h]
        peak = max(sum(1 for a, b in active if a <= t <= b) for t in pts)
        assert (got[h].active_runs, got[h].peak_runs) == (len(active), peak)


def test_quantiles_within_rank_error(spark, sf001):
    calls = A.timed_calls(plans._calls(spark, sf001)).filter(F.col("step_no").isNotNull())
    groups = {}
    for r in calls.select("program_id", "step_no", "seconds").collect():
        groups.setdefault((r.program_id, r.step_no), []).append(r.seconds)
    for r in A.step_duration_quantiles(plans._calls(spark, sf001)).collect():
        vals = sorted(groups[(r.program_id, r.step_no)])
        assert r.calls == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = -(-q * len(vals) // 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * len(vals) + 1 for k in ranks)


def test_runtime_trend_brute_force(spark, sf001):
    s = plans.current_summary(spark, sf001).collect()
    weeks = {}
    for r in s:
        wk = (r.run_start.date() - dt.timedelta(days=r.run_start.weekday()))
        secs = int((r.run_end - r.run_start).total_seconds()) if r.run_end else None
        g = weeks.setdefault((r.program_id, wk), [0, []])
        g[0] += 1
        if r.finished == "Y" and secs is not None:
            g[1].append(secs)
    got = A.runtime_trend(plans.current_summary(spark, sf001)).collect()
    assert len(got) == len(weeks)
    for r in got:
        runs, done = weeks[(r.program_id, r.week_start)]
        assert (r.runs, r.finished_runs) == (runs, len(done))
        if done:
            vals = sorted(done)
            ranks = [i + 1 for i, x in enumerate(vals) if x == r.p50_seconds]
            assert any(abs(k - -(-0.5 * len(vals) // 1)) <= 0.01 * len(vals) + 1 for k in ranks)
