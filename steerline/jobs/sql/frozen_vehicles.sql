WITH marked AS (
    SELECT *, lag([datahora::VARCHAR, latitude::VARCHAR, longitude::VARCHAR]) OVER track
              IS DISTINCT FROM [datahora::VARCHAR, latitude::VARCHAR, longitude::VARCHAR] AS begins,
           lead(record_id) OVER track IS NULL AS is_last
    FROM bus_positions
    WHERE codigo IS NOT NULL
    WINDOW track AS (PARTITION BY codigo ORDER BY captured_at, record_id)
)
SELECT first(record_id ORDER BY captured_at, record_id) AS first_record_id, codigo,
       min(captured_at) AS frozen_from, max(captured_at) AS frozen_to, count(*) AS n_records,
       datahora, latitude, longitude, bool_or(is_last) AS ongoing
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY codigo ORDER BY captured_at, record_id) AS run FROM marked)
GROUP BY codigo, run, datahora, latitude, longitude
HAVING epoch_us(frozen_to) - epoch_us(frozen_from) >= 300000000
