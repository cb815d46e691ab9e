WITH vehicles AS (
    SELECT *, make_timestamptz(poll_us // 900000000 * 900000000) AS quarter_start
    FROM records WHERE codigo IS NOT NULL AND located
    QUALIFY row_number() OVER (PARTITION BY quarter_start, codigo ORDER BY captured_at DESC, record_id DESC) = 1
),
measured AS (
    SELECT station_id, quarter_start, record_id, codigo, linha,
           2 * 6371000 * asin(least(1, sqrt(
             pow(sin(radians(v.latitude - s.latitude) / 2), 2)
             + cos(radians(s.latitude)) * cos(radians(v.latitude)) * pow(sin(radians(v.longitude - s.longitude) / 2), 2)))) AS distance_m
    FROM located_stations s, vehicles v
)
SELECT station_id, quarter_start,
       (row_number() OVER (PARTITION BY station_id, quarter_start ORDER BY distance_m, record_id))::INT AS place,
       record_id, codigo, linha, distance_m
FROM measured
QUALIFY place <= 3
