SELECT record_id, feed_id,
       concat_ws(',', CASE WHEN coalesce(trim(codigo, ' '), '') = '' THEN 'no_vehicle' END,
                      CASE WHEN coalesce(trim(linha, ' '), '') = '' THEN 'no_line' END,
                      CASE WHEN NOT directed THEN 'bad_direction' END,
                      CASE WHEN NOT located THEN 'bad_position' END,
                      CASE WHEN NOT sane_speed THEN 'bad_speed' END,
                      CASE WHEN datahora IS NULL THEN 'no_time' END,
                      CASE WHEN ahead_us < -3600000000 THEN 'stale' END,
                      CASE WHEN ahead_us > 3600000000 THEN 'future' END) AS faults
FROM records
WHERE faults <> ''
