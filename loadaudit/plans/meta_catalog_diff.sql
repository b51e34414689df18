-- Table, column and type findings between the DB and META catalogs, for DuckDB.
WITH db AS (SELECT * FROM meta_columns WHERE catalog = 'DB'),
     me AS (SELECT * FROM meta_columns WHERE catalog = 'META'),
     tdb AS (SELECT DISTINCT layer, table_name FROM db),
     tme AS (SELECT DISTINCT layer, table_name FROM me),
     both_t AS (SELECT * FROM tdb INTERSECT SELECT * FROM tme),
     cols AS (
       SELECT coalesce(d.layer, m.layer) AS layer, coalesce(d.table_name, m.table_name) AS table_name,
              coalesce(d.column_name, m.column_name) AS column_name,
              CASE WHEN d.column_name IS NOT NULL AND m.column_name IS NOT NULL THEN 3 ELSE 2 END AS kind,
              CASE WHEN d.column_name IS NOT NULL AND m.column_name IS NOT NULL THEN 'type mismatch'
                   WHEN d.column_name IS NOT NULL THEN 'column missing in META' ELSE 'column missing in DB' END AS message,
              CASE WHEN d.column_name IS NOT NULL AND m.column_name IS NOT NULL THEN d.data_type END AS data_type,
              CASE WHEN d.column_name IS NOT NULL AND m.column_name IS NOT NULL THEN d.length END AS length,
              CASE WHEN d.column_name IS NOT NULL AND m.column_name IS NOT NULL THEN d.scale END AS scale,
              (d.column_name IS NOT NULL AND m.column_name IS NOT NULL
               AND d.data_type IS NOT DISTINCT FROM m.data_type AND d.length IS NOT DISTINCT FROM m.length
               AND d.scale IS NOT DISTINCT FROM m.scale) AS same
       FROM (SELECT db.* FROM db JOIN both_t USING (layer, table_name)) d
       FULL OUTER JOIN (SELECT me.* FROM me JOIN both_t USING (layer, table_name)) m
         ON d.layer = m.layer AND d.table_name = m.table_name AND d.column_name = m.column_name
     ),
     findings AS (SELECT layer, table_name, column_name, kind, message, data_type, length, scale FROM cols WHERE NOT same)
SELECT * FROM findings
UNION ALL
SELECT layer, table_name, NULL, 1, 'table missing in META', NULL, NULL, NULL FROM (SELECT * FROM tdb EXCEPT SELECT * FROM tme)
UNION ALL
SELECT layer, table_name, NULL, 1, 'table missing in DB', NULL, NULL, NULL FROM (SELECT * FROM tme EXCEPT SELECT * FROM tdb)
UNION ALL
SELECT layer, table_name, NULL, 0, 'pass', NULL, NULL, NULL
FROM both_t b WHERE NOT EXISTS (SELECT 1 FROM findings f WHERE f.layer = b.layer AND f.table_name = b.table_name)
