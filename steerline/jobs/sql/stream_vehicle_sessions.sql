WITH marked AS (
    SELECT *, coalesce(poll_us - lag(poll_us) OVER (PARTITION BY codigo ORDER BY poll_us, record_id) > 300000000, true) AS begins
    FROM records WHERE codigo IS NOT NULL
)
SELECT codigo, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS n_records,
       count(DISTINCT linha) AS n_lines,
       CASE WHEN session < max(session) OVER (PARTITION BY codigo) THEN 'resumed'
            WHEN (SELECT max(poll_us) FROM records) - max(poll_us) > 300000000 THEN 'silent'
            ELSE 'open' END AS state
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY codigo ORDER BY poll_us, record_id) AS session FROM marked)
GROUP BY codigo, session
