WITH sightings AS (
    SELECT * FROM bus_positions WHERE codigo IS NOT NULL AND linha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo, captured_at ORDER BY record_id DESC) = 1
),
marked AS (
    SELECT *, lag(linha) OVER (PARTITION BY codigo ORDER BY captured_at) IS DISTINCT FROM linha AS begins FROM sightings
)
SELECT codigo, period_no, linha, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY codigo ORDER BY period_no) AS valid_to,
       max(captured_at) AS last_seen, count(*) AS n_sightings
FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY codigo ORDER BY captured_at))::INT AS period_no FROM marked)
GROUP BY codigo, period_no, linha
