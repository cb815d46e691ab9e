WITH paths AS (
    SELECT id_migracao_trajeto,
           list_filter(shape, lambda p: p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
                                        AND NOT (p.latitude = 0 AND p.longitude = 0)) AS path
    FROM routes
),
segments AS (SELECT id_migracao_trajeto, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM paths WHERE len(path) >= 2),
planar AS (
    SELECT record_id, codigo, id_migracao_trajeto,
           (longitude - a.longitude) * cos(radians(latitude)) AS x, latitude - a.latitude AS y,
           (b.longitude - a.longitude) * cos(radians(latitude)) AS dx, b.latitude - a.latitude AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE least(1, greatest(0, (x * dx + y * dy) / (dx * dx + dy * dy))) END AS t
    FROM records JOIN segments USING (id_migracao_trajeto)
    WHERE located
)
SELECT record_id, codigo, id_migracao_trajeto, min(sqrt(pow(x - t * dx, 2) + pow(y - t * dy, 2))) * 111195 AS distance_m
FROM planar
GROUP BY record_id, codigo, id_migracao_trajeto
HAVING distance_m > 200
