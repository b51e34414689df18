"""Values of stored and derived tables, worked out by hand or in DuckDB from the same rows."""

import shutil
from datetime import date, datetime

from conftest import bag, duck, duck_frames
from pyspark.sql import functions as F

from loadaudit.operators import joblog as L
from loadaudit.plans import jobdef, joblog, textcal
from loadaudit.sources.tables import read_table

S = "run_start timestamp_ntz"
# Calls of a made-up program: seq, run start, step, end, rows, kind, error, round, received (UTC).
CALLS = [
    (1, "20260105100000", 1, "20260105100010", "5", "I", None, None, "2026-01-05 01:00:10"),
    (2, "20260105100000", 2, "20260105100100", "7", "D", "9", "02", "2026-01-05 01:01:00"),
    (2, "20260105100000", 2, "20260105100100", "7", "D", "9", "02", "2026-01-05 01:01:00"),
    (3, "20260105100000", 2, None, "4", "D", "0", "01", "2026-01-05 16:30:00"),  # the step once more; next day in Seoul
    (4, "20260105100000", 999, "20260105100300", "x", "L", None, "01", "2026-01-05 02:00:00"),  # no number of rows
    (5, "20260106100000", 3, "20260106095950", " 11 ", "I", None, "01", "2026-01-06 02:00:00"),
]


def calls(spark, folder):
    schema = read_table(spark, folder, "step_events").schema
    made = [{"seq": q, "program_id": "MCSRK_7", "target": "DM.t", "step_name": "s", "base_date": "202601", "run_start": r,
             "step_no": n, "step_start": r, "step_end": e, "row_count": c, "dml_kind": k, "error_no": x, "round": o,
             "received_at": at} for q, r, n, e, c, k, x, o, at in CALLS]
    types = ", ".join(f"{f.name} {'string' if f.name == 'received_at' else f.dataType.simpleString()}" for f in schema)
    df = spark.createDataFrame([tuple(m.get(c) for c in schema.names) for m in made], types)
    return df.withColumn("received_at", F.col("received_at").cast("timestamp"))


def test_flush_takes_maxima_and_finishes_runs(spark, sf001):
    stored = joblog._stored(spark, sf001)
    old = stored.limit(1).select(*[F.lit(v).cast(stored.schema[c].dataType).alias(c) for c, v in (dict.fromkeys(stored.columns) | {
        "program_id": "MCSRK_7", "run_start": "2026-01-05 10:00:00", "step_no": "777", "round": "zz", "insert_count": 100,
        "delete_count": 0, "read_count": 0, "reject_count": 1, "last_seq": 1, "finished": "N", "run_date": "2026-01-05"}).items()])
    pick = lambda df: {str(r.run_start)[8:10]: (r.step_no, r.round, r.insert_count, r.delete_count, r.reject_count, r.result_code,
                                               r.run_elapsed, r.error_no, str(r.run_end)[11:], r.finished, r.last_seq)
                       for r in df.collect()}
    new = ("003", "01", 11, 0, 0, "00", "235950", "0", "09:59:50", "Y", 5)
    assert pick(L.buffered_flush(old.limit(0), calls(spark, sf001))) == {
        "05": ("002", "02", 5, 11, 0, "99", "xx", "9", "10:01:00", "Y", 3), "06": new}
    assert pick(L.buffered_flush(old, calls(spark, sf001))) == {  # call 1 is applied already
        "05": ("777", "zz", 100, 11, 1, "99", "xx", "9", "10:01:00", "Y", 3), "06": new}


def test_step_timing(spark, sf001):
    got = {r.seq: (r.started_at, r.ended_at, r.seconds, r.step_no, r.error_msg, r.run_date)
           for r in L.step_timing(calls(spark, sf001)).collect()}
    begin = datetime(2026, 1, 5, 10)
    assert len(got) == 5 and got[2] == (begin, datetime(2026, 1, 5, 10, 1), 60, "002", " ", date(2026, 1, 5))
    assert got[3] == (begin, None, None, "002", " ", date(2026, 1, 6))
    assert got[4] == (begin, datetime(2026, 1, 5, 10, 3), 180, "999", "row_count", date(2026, 1, 5))
    assert got[5][2] == -10


def test_staged_run_replaces_a_retried_step(spark, sf001):
    got = {r.run_start.day: (r.state, r.insert_count, r.delete_count, r.step_no, r.last_seq)
           for r in L.staged_runs(calls(spark, sf001)).collect()}
    # Call 2 failed and so closed the run after call 1; the second try came too late.
    assert got == {5: ("closed", 5, 7, "002", 2), 6: ("open", 11, 0, "003", 5)}
    retried = calls(spark, sf001).withColumn("error_no", F.lit(None).cast("string"))
    run = L.staged_runs(retried).filter("run_start < '2026-01-06'").first()
    assert (run.state, run.insert_count, run.delete_count, run.last_seq) == ("open", 5, 4, 3)


def test_summary_as_of(spark, sf001):
    instant = F.lit("2026-01-05 02:00:00").cast("timestamp")
    stored = joblog._stored(spark, sf001).limit(0)
    got = L.summary_as_of(stored, calls(spark, sf001), instant).collect()
    assert [(r.insert_count, r.delete_count, r.last_seq, r.result_code) for r in got] == [(5, 7, 2, "99")]
    everything = L.summary_as_of(stored, calls(spark, sf001), F.lit("2027-01-01").cast("timestamp"))
    assert bag(everything.collect()) == bag(L.incremental_merge(stored, calls(spark, sf001)).collect())


def test_retention(spark, sf001):
    want = duck(sf001, f"SELECT {', '.join(L.SUMMARY_COLUMNS)} FROM run_log WHERE run_date > DATE '2027-12-28' - 730")
    assert bag(joblog.log_retention_write(spark, sf001).collect()) == bag(want) and want


def test_reports_on_the_current_summary(spark, sf001):
    frames = {"s": joblog.current_summary(spark, sf001), "a": read_table(spark, sf001, "job_attributes")}
    widths = ", ".join(f"('{c}', {w})" for c, w in textcal.DECLARED_WIDTHS.items())
    values = " UNION ALL ".join(f"SELECT program_id, run_start, '{c}' AS c, {c} AS v FROM s" for c in textcal.DECLARED_WIDTHS)
    want = duck_frames(frames, f"""
        SELECT program_id, run_start, c, 2 * length(v) - length(regexp_replace(v, '[^\\x00-\\x7F]', '', 'g')) AS width, w
        FROM ({values}) JOIN (VALUES {widths}) AS t(k, w) ON c = k WHERE width > w""")
    assert bag(textcal.text_width_violations(spark, sf001).collect()) == bag(want) and want
    want = duck_frames(frames, """
        WITH j AS (SELECT DISTINCT job_name, string_split_regex(trim(value), '\\s+')[3] AS program FROM a
                   WHERE upper(trim(attribute)) = 'CMDLINE')
        SELECT job_name, program, count(*), max(run_start), arg_max(result_code, run_start), arg_max(finished, run_start)
        FROM j JOIN s ON program = program_id GROUP BY ALL""")
    assert bag(jobdef.jobdef_program_status(spark, sf001).collect()) == bag(want) and want
