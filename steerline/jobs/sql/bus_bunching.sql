WITH vehicles AS (
    SELECT * FROM timely WHERE linha IS NOT NULL AND directed AND located AND abs(ahead_us) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, codigo ORDER BY record_id) = 1
)
SELECT snapshot_id, a.codigo AS codigo_a, b.codigo AS codigo_b, linha, sentido,
       2 * 6371000 * asin(least(1, sqrt(
             pow(sin(radians(b.latitude - a.latitude) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
FROM vehicles a JOIN vehicles b USING (snapshot_id, linha, sentido)
WHERE a.codigo < b.codigo AND distance_m <= 200
