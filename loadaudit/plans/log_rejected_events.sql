-- Calls that cannot be recorded, with the first failing check, for DuckDB.
WITH calls AS (SELECT DISTINCT ON (seq) * FROM step_events),
checked AS (
  SELECT seq, program_id, run_start,
    CASE
      WHEN program_id IS NULL THEN 'program_id'
      WHEN NOT coalesce(regexp_full_match(run_start, '[0-9]{14}')
                        AND try_strptime(run_start, '%Y%m%d%H%M%S') IS NOT NULL, false) THEN 'run_start'
      WHEN step_start IS NOT NULL AND NOT (regexp_full_match(step_start, '[0-9]{14}')
                        AND try_strptime(step_start, '%Y%m%d%H%M%S') IS NOT NULL) THEN 'step_start'
      WHEN step_end IS NOT NULL AND NOT (regexp_full_match(step_end, '[0-9]{14}')
                        AND try_strptime(step_end, '%Y%m%d%H%M%S') IS NOT NULL) THEN 'step_end'
      WHEN row_count IS NOT NULL AND NOT (regexp_full_match(trim(row_count), '-?[0-9]+')
                        AND try_cast(trim(row_count) AS BIGINT) IS NOT NULL) THEN 'row_count'
      WHEN base_date IS NOT NULL AND NOT (regexp_full_match(substr(base_date, 1, 6), '[0-9]{6}')
                        AND CAST(substr(base_date, 5, 2) AS INT) BETWEEN 1 AND 12) THEN 'base_date'
    END AS reason
  FROM calls
)
SELECT seq, program_id, run_start, reason FROM checked WHERE reason IS NOT NULL
