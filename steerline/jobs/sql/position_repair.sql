WITH homes AS (
    SELECT feed_id, floor(latitude) AS home_y, floor(longitude) AS home_x FROM records WHERE located GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, home_y, home_x) = 1
),
ways AS (
    SELECT id_migracao_trajeto, linha AS usual_line, sentido AS usual_direction
    FROM records
    WHERE isfinite(id_migracao_trajeto) AND id_migracao_trajeto <> 0 AND trim(linha, ' ') <> '' AND directed
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY id_migracao_trajeto ORDER BY count(*) DESC, usual_line, usual_direction) = 1
),
readings AS (
    SELECT record_id, feed_id, unnest([
        {'choice': 0, 'fault': NULL, 'y': latitude, 'x': longitude},
        {'choice': 1, 'fault': 'swapped', 'y': longitude, 'x': latitude},
        {'choice': 2, 'fault': 'decimal_point', 'y': latitude / 1e6, 'x': longitude},
        {'choice': 3, 'fault': 'decimal_point', 'y': latitude, 'x': longitude / 1e6},
        {'choice': 4, 'fault': 'decimal_point', 'y': latitude / 1e6, 'x': longitude / 1e6}
    ], recursive := true)
    FROM records
),
places AS (
    SELECT record_id, fault, y, x
    FROM readings JOIN homes USING (feed_id)
    WHERE abs(y) <= 90 AND abs(x) <= 180 AND NOT (y = 0 AND x = 0)
      AND abs(floor(y) - home_y) <= 1 AND abs(floor(x) - home_x) <= 1
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY choice) = 1
),
better AS (
    SELECT *,
           CASE WHEN abs(ahead_us) > 3600000000 AND datahora >= 0
                     AND abs(datahora::HUGEINT * 1000 - poll_us // 1000) <= 3600000 THEN datahora * 1000 END AS millis,
           CASE WHEN coalesce(trim(linha, ' '), '') = ''
                     OR (upper(trim(linha, ' ')) = upper(trim(usual_line, ' ')) AND linha <> usual_line) THEN usual_line END AS line,
           CASE WHEN lower(trim(sentido, ' ')) IN ('ida', 'volta') AND NOT directed THEN lower(trim(sentido, ' '))
                WHEN coalesce(trim(sentido, ' '), '') = '' THEN usual_direction END AS direction
    FROM records LEFT JOIN ways USING (id_migracao_trajeto) LEFT JOIN places USING (record_id)
)
SELECT record_id, coalesce(y, latitude) AS latitude, coalesce(x, longitude) AS longitude,
       coalesce(millis, datahora) AS datahora, coalesce(line, linha) AS linha, coalesce(direction, sentido) AS sentido,
       concat_ws(',', fault, if(millis IS NULL, NULL, 'seconds'), if(line IS NULL, NULL, 'line'),
                 if(direction IS NULL, NULL, 'direction')) AS repairs
FROM better
WHERE repairs <> ''
