SELECT codigo, record_id, feed_id, linha, latitude, longitude, velocidade, datahora,
       min(captured_at) OVER vehicle AS first_seen, max(captured_at) OVER vehicle AS last_seen,
       count(*) OVER vehicle AS n_records
FROM records
WHERE codigo IS NOT NULL AND located AND ahead_us <= 3600000000
WINDOW vehicle AS (PARTITION BY codigo)
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY datahora DESC, record_id) = 1
