WITH usable AS (
    SELECT * FROM timely WHERE linha IS NOT NULL AND directed AND located
    QUALIFY row_number() OVER (PARTITION BY codigo, datahora ORDER BY record_id) = 1
),
marked AS (
    SELECT *, lag({'latitude': latitude, 'longitude': longitude}) OVER track AS p,
           coalesce(lag(linha) OVER track <> linha OR lag(sentido) OVER track <> sentido
                    OR datahora - lag(datahora) OVER track > 300000, true) AS begins
    FROM usable
    WINDOW track AS (PARTITION BY codigo ORDER BY datahora)
)
SELECT codigo, min(fix_at) AS started_at, max(fix_at) AS ended_at, linha, sentido, count(*) AS n_fixes,
       sum(CASE WHEN begins THEN 0 ELSE 2 * 6371000 * asin(least(1, sqrt(
             pow(sin(radians(latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - p.longitude) / 2), 2)))) END) AS distance_m
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY codigo ORDER BY datahora) AS trip FROM marked)
GROUP BY codigo, trip, linha, sentido
