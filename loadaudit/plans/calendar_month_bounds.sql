-- Month, work date and month bounds of the base dates of valid calls, for DuckDB.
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
b AS (SELECT DISTINCT base_date FROM valid WHERE base_date IS NOT NULL)
SELECT base_date, substr(base_date, 1, 6) AS yyyymm,
  CASE WHEN length(trim(base_date)) = 6 THEN substr(base_date, 1, 6) || '01' ELSE base_date END AS work_date,
  substr(base_date, 1, 6) || '01' AS month_start,
  strftime(last_day(strptime(substr(base_date, 1, 6) || '01', '%Y%m%d')), '%Y%m%d') AS month_end
FROM b
