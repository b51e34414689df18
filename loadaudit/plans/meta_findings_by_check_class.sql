-- Open findings per layer and check class, for DuckDB.
WITH ex AS (SELECT DISTINCT layer, trim(table_name, E' \t\r\n') AS t FROM check_exclusions),
open AS (
  SELECT f.*, trim(f.table_name, E' \t\r\n') AS t FROM check_findings f
  WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.layer = f.layer AND ex.t = trim(f.table_name, E' \t\r\n'))
)
SELECT layer, check_class, count(*) AS findings, count(DISTINCT t) AS tables,
  count(*) FILTER (WHERE kind = 1) AS table_findings,
  count(*) FILTER (WHERE kind = 2) AS column_findings,
  count(*) FILTER (WHERE kind = 3) AS type_findings
FROM open GROUP BY layer, check_class
