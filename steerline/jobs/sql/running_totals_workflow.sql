WITH arrived AS (
    SELECT 1 AS run_no, * FROM records WHERE day = '2025-03-11' UNION ALL SELECT 2, * FROM records
), vehicles AS (
    SELECT run_no, count(*) AS n_records, last(linha ORDER BY captured_at, record_id) AS linha, max(captured_at) AS seen
    FROM arrived WHERE codigo IS NOT NULL GROUP BY run_no, codigo
)
SELECT run_no, linha, count(*) AS n_vehicles, sum(n_records)::BIGINT AS n_records, max(seen) AS last_seen
FROM vehicles GROUP BY run_no, linha HAVING count(*) >= 2
