-- Area, subject, load type, schema and table per (program, target), for DuckDB.
WITH p AS (SELECT DISTINCT program_id, target, upper(program_id) AS u FROM step_events WHERE program_id IS NOT NULL),
c AS (
  SELECT program_id, target, u,
    CASE WHEN u LIKE 'MIG\_%' ESCAPE '\' THEN 'MG' WHEN u LIKE 'AEB%' THEN 'IF'
         WHEN u LIKE 'WF\_%' ESCAPE '\' THEN 'STG' WHEN u LIKE 'M%' THEN 'DM' ELSE 'DW' END AS area,
    CASE WHEN u LIKE 'MIG\_%' ESCAPE '\' THEN 'MG' WHEN u LIKE 'AEB%' THEN substr(u, 4, 3)
         WHEN u LIKE 'WF\_%' ESCAPE '\' THEN substr(u, 7, 2) ELSE substr(u, 4, 2) END AS subject,
    CASE WHEN u LIKE 'MIG\_%' ESCAPE '\' THEN 'INI' WHEN u LIKE 'AEB%' THEN 'CHG'
         WHEN u LIKE 'WF\_%' ESCAPE '\' THEN (CASE WHEN substr(u, 4, 1) = 'C' THEN 'CHG' ELSE 'INI' END)
         WHEN substr(u, 2, 1) = 'I' THEN 'INI' ELSE 'CHG' END AS load_type
  FROM p
)
SELECT program_id, target, area, subject, load_type,
  CASE WHEN u LIKE 'AEB%' THEN subject WHEN strpos(target, '.') > 0 THEN substr(target, 1, strpos(target, '.') - 1) ELSE 'ZZ' END AS schema_name,
  CASE WHEN u LIKE 'AEB%' THEN target WHEN strpos(target, '.') > 0 THEN substr(target, strpos(target, '.') + 1) ELSE target END AS table_name
FROM c
