-- Runs whose base date is not the usual one for their run day, for DuckDB.
-- s is the current summary: the stored summary with the call feed applied.
WITH s AS (
WITH calls AS (SELECT DISTINCT ON (seq) * FROM step_events),
valid AS (
  SELECT * FROM calls
  WHERE program_id IS NOT NULL
    AND coalesce(regexp_full_match(run_start, '[0-9]{14}') AND try_strptime(run_start, '%Y%m%d%H%M%S') IS NOT NULL, false)
    AND (step_start IS NULL OR (regexp_full_match(step_start, '[0-9]{14}') AND try_strptime(step_start, '%Y%m%d%H%M%S') IS NOT NULL))
    AND (step_end IS NULL OR (regexp_full_match(step_end, '[0-9]{14}') AND try_strptime(step_end, '%Y%m%d%H%M%S') IS NOT NULL))
    AND (row_count IS NULL OR (regexp_full_match(trim(row_count), '-?[0-9]+') AND try_cast(trim(row_count) AS BIGINT) IS NOT NULL))
    AND (base_date IS NULL OR (regexp_full_match(substr(base_date, 1, 6), '[0-9]{6}') AND CAST(substr(base_date, 5, 2) AS INT) BETWEEN 1 AND 12))
),
enriched AS (
  SELECT seq, program_id, strptime(run_start, '%Y%m%d%H%M%S') AS run_start,
    CASE WHEN upper(program_id) LIKE 'MIG\_%' ESCAPE '\' THEN 'MG' WHEN upper(program_id) LIKE 'AEB%' THEN 'IF'
         WHEN upper(program_id) LIKE 'WF\_%' ESCAPE '\' THEN 'STG' WHEN upper(program_id) LIKE 'M%' THEN 'DM' ELSE 'DW' END AS area,
    CASE WHEN upper(program_id) LIKE 'MIG\_%' ESCAPE '\' THEN 'MG' WHEN upper(program_id) LIKE 'AEB%' THEN substr(upper(program_id), 4, 3)
         WHEN upper(program_id) LIKE 'WF\_%' ESCAPE '\' THEN substr(upper(program_id), 7, 2) ELSE substr(upper(program_id), 4, 2) END AS subject,
    CASE WHEN upper(program_id) LIKE 'MIG\_%' ESCAPE '\' THEN 'INI' WHEN upper(program_id) LIKE 'AEB%' THEN 'CHG'
         WHEN upper(program_id) LIKE 'WF\_%' ESCAPE '\' THEN (CASE WHEN substr(upper(program_id), 4, 1) = 'C' THEN 'CHG' ELSE 'INI' END)
         WHEN substr(upper(program_id), 2, 1) = 'I' THEN 'INI' ELSE 'CHG' END AS load_type,
    CASE WHEN upper(program_id) LIKE 'AEB%' THEN substr(upper(program_id), 4, 3)
         WHEN strpos(target, '.') > 0 THEN substr(target, 1, strpos(target, '.') - 1) ELSE 'ZZ' END AS schema_name,
    CASE WHEN upper(program_id) LIKE 'AEB%' THEN target
         WHEN strpos(target, '.') > 0 THEN substr(target, strpos(target, '.') + 1) ELSE target END AS table_name,
    base_date, coalesce(round, ' ') AS round, step_no AS step_no_num,
    substr(lpad(CAST(step_no AS VARCHAR), 3, '0'), 1, 3) AS step_no,
    try_strptime(step_end, '%Y%m%d%H%M%S') AS step_end,
    date_diff('second', strptime(run_start, '%Y%m%d%H%M%S'), try_strptime(step_end, '%Y%m%d%H%M%S')) AS run_secs,
    (error_no IS NULL OR error_no = '0') AS ok, error_no AS raw_no, error_msg AS raw_msg,
    CASE WHEN dml_kind = 'I' THEN coalesce(CAST(trim(row_count) AS BIGINT), 0) ELSE 0 END AS ins,
    CASE WHEN dml_kind = 'D' THEN coalesce(CAST(trim(row_count) AS BIGINT), 0) ELSE 0 END AS del,
    CASE WHEN dml_kind = 'L' THEN coalesce(CAST(trim(row_count) AS BIGINT), 0) ELSE 0 END AS rd,
    CASE WHEN dml_kind = 'R' THEN coalesce(CAST(trim(row_count) AS BIGINT), 0) ELSE 0 END AS rej
  FROM valid
),
fresh AS (
  SELECT e.* FROM enriched e LEFT JOIN run_log s ON s.program_id = e.program_id AND s.run_start = e.run_start
  WHERE s.last_seq IS NULL OR e.seq > s.last_seq
),
rolled AS (
  SELECT program_id, run_start, count(*) AS calls, max(seq) AS last_seq,
    arg_min_null(area, seq) AS area, arg_min_null(subject, seq) AS subject, arg_min_null(load_type, seq) AS load_type,
    arg_min_null(schema_name, seq) AS schema_name, arg_min_null(table_name, seq) AS table_name,
    arg_min_null(base_date, seq) AS base_date, arg_min_null(round, seq) AS round,
    arg_max_null(step_no, seq) AS step_no, arg_max_null(step_no_num, seq) AS step_no_num, arg_max_null(step_end, seq) AS run_end,
    arg_max_null(run_secs, seq) AS run_secs, arg_max_null(ok, seq) AS ok, arg_max_null(raw_no, seq) AS raw_no,
    arg_max_null(raw_msg, seq) AS raw_msg,
    sum(ins) AS ins, sum(del) AS del, sum(rd) AS rd, sum(rej) AS rej
  FROM fresh GROUP BY program_id, run_start
),
fmt AS (
  SELECT *, CASE WHEN run_secs IS NULL THEN 'xx' ELSE
    lpad(CAST(((run_secs % 86400 + 86400) % 86400) // 3600 AS VARCHAR), 2, '0') ||
    lpad(CAST((((run_secs % 86400 + 86400) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') ||
    lpad(CAST(((run_secs % 86400 + 86400) % 86400) % 60 AS VARCHAR), 2, '0') END AS run_elapsed
  FROM rolled
)
SELECT s.program_id, s.run_start, s.area, s.subject, s.load_type, s.base_date, s.run_end, s.schema_name,
  s.table_name, s.step_no, s.run_elapsed, s.round, s.insert_count, s.delete_count, s.read_count, s.reject_count,
  s.result_code, s.finished, s.error_no, s.error_msg, s.last_seq, s.run_date
FROM run_log s WHERE NOT EXISTS (SELECT 1 FROM fmt f WHERE f.program_id = s.program_id AND f.run_start = s.run_start)
UNION ALL
SELECT s.program_id, s.run_start, s.area, s.subject, s.load_type, s.base_date, f.run_end, s.schema_name,
  s.table_name, f.step_no, f.run_elapsed, s.round, CAST(s.insert_count + f.ins AS BIGINT), CAST(s.delete_count + f.del AS BIGINT),
  CAST(s.read_count + f.rd AS BIGINT), CAST(s.reject_count + f.rej AS BIGINT),
  CASE WHEN f.ok THEN '00' ELSE '99' END,
  CASE WHEN coalesce(f.step_no_num >= 998, false) THEN 'Y' ELSE 'N' END,
  CASE WHEN f.ok THEN '0' ELSE f.raw_no END,
  CASE WHEN f.ok THEN ' ' ELSE coalesce(f.raw_msg, '') END,
  f.last_seq, s.run_date
FROM run_log s JOIN fmt f ON f.program_id = s.program_id AND f.run_start = s.run_start
UNION ALL
SELECT f.program_id, f.run_start, f.area, f.subject, f.load_type, f.base_date, f.run_end, f.schema_name, f.table_name,
  f.step_no, f.run_elapsed, f.round, CAST(f.ins AS BIGINT), CAST(f.del AS BIGINT), CAST(f.rd AS BIGINT), CAST(f.rej AS BIGINT),
  CASE WHEN f.ok THEN '00' ELSE '99' END,
  CASE WHEN coalesce(f.step_no_num >= 998, false) AND f.calls > 1 THEN 'Y' ELSE 'N' END,
  CASE WHEN f.ok THEN '0' ELSE f.raw_no END,
  CASE WHEN f.ok THEN ' ' WHEN f.raw_msg IS NOT NULL THEN f.raw_msg WHEN f.calls = 1 THEN ' ' ELSE '' END,
  f.last_seq, CAST(f.run_start AS DATE)
FROM fmt f WHERE NOT EXISTS (SELECT 1 FROM run_log s WHERE f.program_id = s.program_id AND f.run_start = s.run_start)

)
SELECT * FROM (
  SELECT program_id, run_start, base_date,
    CASE WHEN regexp_full_match(base_date, '[0-9]{8}') AND strftime(try_strptime(base_date, '%Y%m%d'), '%Y%m%d') = base_date
           THEN strftime(CAST(run_start AS DATE) - INTERVAL 1 DAY, '%Y%m%d')
         WHEN regexp_full_match(base_date, '[0-9]{6}')
           THEN strftime(date_trunc('month', run_start) - INTERVAL 1 MONTH, '%Y%m') END AS expected,
    CASE WHEN regexp_full_match(base_date, '[0-9]{8}') AND strftime(try_strptime(base_date, '%Y%m%d'), '%Y%m%d') = base_date
           THEN 'daily' WHEN regexp_full_match(base_date, '[0-9]{6}') THEN 'monthly' END AS cadence
  FROM s) WHERE expected IS NOT NULL AND base_date <> expected
