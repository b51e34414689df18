-- Seqs delivered more than once, for DuckDB.
SELECT seq, count(*) AS copies, max(program_id) AS program_id, max(run_start) AS run_start,
       max(received_at) AS received_at
FROM step_events GROUP BY seq HAVING count(*) > 1
