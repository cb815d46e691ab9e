WITH legs AS (
    SELECT codigo, fix_day, datahora - p.datahora AS millis,
           2 * 6371000 * asin(least(1, sqrt(
             pow(sin(radians(latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - p.longitude) / 2), 2)))) AS metres,
           CASE WHEN millis > 300000 THEN 'gap' WHEN metres / millis * 3600 > 150 THEN 'jump'
                WHEN millis IS NOT NULL THEN 'counted' END AS kind
    FROM (SELECT *, lag({'latitude': latitude, 'longitude': longitude, 'datahora': datahora})
                    OVER (PARTITION BY codigo ORDER BY datahora) AS p FROM fixes)
)
SELECT codigo, fix_day AS day, count(*) AS n_fixes, count(*) FILTER (kind = 'gap') AS n_gaps,
       count(*) FILTER (kind = 'jump') AS n_jumps, coalesce(sum(metres) FILTER (kind = 'counted'), 0) AS distance_m,
       coalesce(sum(millis) FILTER (kind = 'counted'), 0)::BIGINT AS tracked_ms
FROM legs
GROUP BY codigo, fix_day
