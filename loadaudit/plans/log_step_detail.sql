-- One detail row per valid call, for DuckDB.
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
parsed AS (
  SELECT *, strptime(run_start, '%Y%m%d%H%M%S') AS rs,
         try_strptime(step_start, '%Y%m%d%H%M%S') AS ss,
         try_strptime(step_end, '%Y%m%d%H%M%S') AS se,
         min(seq) OVER (PARTITION BY program_id, strptime(run_start, '%Y%m%d%H%M%S')) AS first_seq,
         (error_no IS NULL OR error_no = '0') AS ok
  FROM valid
),
secs AS (
  SELECT *, CASE WHEN seq = first_seq THEN date_diff('second', rs, se) ELSE date_diff('second', ss, se) END AS e
  FROM parsed
)
SELECT seq,
  CASE WHEN upper(program_id) LIKE 'MIG\_%' ESCAPE '\' THEN 'MG' WHEN upper(program_id) LIKE 'AEB%' THEN 'IF'
       WHEN upper(program_id) LIKE 'WF\_%' ESCAPE '\' THEN 'STG' WHEN upper(program_id) LIKE 'M%' THEN 'DM' ELSE 'DW' END AS area,
  program_id, step_name, base_date,
  substr(lpad(CAST(step_no AS VARCHAR), 3, '0'), 1, 3) AS step_no,
  rs AS run_start, ss AS step_start, se AS step_end,
  CASE WHEN e IS NULL THEN 'xx' ELSE
    lpad(CAST(((e % 86400 + 86400) % 86400) // 3600 AS VARCHAR), 2, '0') ||
    lpad(CAST((((e % 86400 + 86400) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') ||
    lpad(CAST(((e % 86400 + 86400) % 86400) % 60 AS VARCHAR), 2, '0') END AS elapsed,
  coalesce(CAST(trim(row_count) AS BIGINT), 0) AS row_count,
  CASE WHEN ok THEN '00' ELSE '99' END AS result_code,
  CASE WHEN ok THEN '0' ELSE error_no END AS error_no,
  CASE WHEN ok THEN ' ' ELSE coalesce(error_msg, ' ') END AS error_msg
FROM secs
