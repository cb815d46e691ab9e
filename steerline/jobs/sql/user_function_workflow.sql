WITH generations AS (
    SELECT snapshot_id, (min(captured_at) >= '2025-03-12 00:00:00+00')::INT AS generation FROM records GROUP BY 1
), kept AS (
    SELECT snapshot_id, generation, record_id, codigo, latitude, longitude,
           CASE WHEN generation = 0 THEN trim(linha, ' ')
                ELSE translate(trim(linha, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS line
    FROM records JOIN generations USING (snapshot_id)
    WHERE located
), gaps AS (
    SELECT a.snapshot_id, a.generation,
           min(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           )))) AS gap_m
    FROM kept a JOIN kept b ON b.snapshot_id = a.snapshot_id AND b.line = a.line AND b.codigo <> a.codigo
    GROUP BY a.snapshot_id, a.generation, a.record_id
)
SELECT snapshot_id, generation, count(*) AS n_gaps, median(gap_m) AS median_gap_m FROM gaps GROUP BY ALL
