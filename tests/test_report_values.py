"""Reports over logs and metadata against plain SQL over the same rows."""

import pytest
from conftest import bag, duck_frames

from loadaudit.operators import loganalytics as A
from loadaudit.plans import joblog

OPEN = """WITH f AS (SELECT * REPLACE (trim(table_name, E' \\t\\r\\n') AS table_name) FROM check_findings),
  x AS (SELECT DISTINCT layer, trim(table_name, E' \\t\\r\\n') AS table_name FROM check_exclusions),
  o AS (SELECT * FROM f ANTI JOIN x USING (layer, table_name)) """

CALL_REPORTS = {
    "slowest_steps": """SELECT program_id, n, seq, run_start, step_no, step_name, s FROM (
        SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY s DESC, seq) AS n FROM (
          SELECT *, epoch(step_end - step_start)::BIGINT AS s FROM c
          WHERE step_start IS NOT NULL AND step_end IS NOT NULL)) WHERE n <= 10""",
    "retried_steps": """SELECT program_id, run_start, step_no, count(*), min(seq), max(seq), arg_max(result_code, seq)
        FROM c WHERE step_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
    "error_catalog": """WITH e AS (SELECT * FROM c WHERE result_code = '99'),
          m AS (SELECT error_no, raw_error_msg, row_number() OVER (PARTITION BY error_no
                  ORDER BY count(*) DESC, raw_error_msg) AS n
                FROM e WHERE raw_error_msg IS NOT NULL GROUP BY error_no, raw_error_msg)
        SELECT error_no, count(*), count(DISTINCT (program_id, run_start)), count(DISTINCT program_id), min(step_start),
               (SELECT raw_error_msg FROM m WHERE m.error_no = e.error_no AND n = 1) FROM e GROUP BY error_no""",
    "rowcount_outliers": """WITH m AS (SELECT program_id, step_no, median("rows") AS med, mad("rows") AS dev
          FROM c WHERE step_no IS NOT NULL GROUP BY ALL HAVING count(*) >= 20)
        SELECT seq, program_id, step_no, "rows", med::DOUBLE, dev::DOUBLE FROM c JOIN m USING (program_id, step_no)
        WHERE abs("rows" - med) > 5 * greatest(dev, 1)""",
}
SUMMARY_REPORTS = {
    "failure_streaks": """SELECT program_id, min(run_start), max(run_start), count(*) FROM (
          SELECT *, n - row_number() OVER (PARTITION BY program_id ORDER BY run_start) AS island FROM (
            SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY run_start) AS n FROM s)
          WHERE result_code = '99') GROUP BY program_id, island HAVING count(*) >= 3""",
    "missing_days": """WITH d AS (SELECT program_id, finished, try_strptime(base_date, '%Y%m%d')::DATE AS d FROM s
          WHERE regexp_full_match(base_date, '[0-9]{8}')),
          a AS (SELECT program_id, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
                FROM d WHERE d IS NOT NULL GROUP BY program_id)
        SELECT program_id, strftime(d, '%Y%m%d') FROM a ANTI JOIN (SELECT * FROM d WHERE finished = 'Y') USING (program_id, d)
        """,
}


@pytest.fixture(scope="module")
def calls(spark, sf001):
    return joblog._calls(spark, sf001).cache()


@pytest.fixture(scope="module")
def summary(spark, sf001):
    return joblog.current_summary(spark, sf001).cache()


@pytest.mark.parametrize("report", CALL_REPORTS)
def test_reports_over_calls(calls, report):
    assert bag(getattr(A, report)(calls).collect()) == bag(duck_frames({"c": calls}, CALL_REPORTS[report]))


@pytest.mark.parametrize("report", SUMMARY_REPORTS)
def test_reports_over_the_summary(summary, report):
    assert bag(getattr(A, report)(summary).collect()) == bag(duck_frames({"s": summary}, SUMMARY_REPORTS[report]))
