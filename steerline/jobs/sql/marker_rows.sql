SELECT record_id, feed_id,
       concat_ws('; ', linha, codigo, sentido,
                 CASE WHEN isnan(velocidade) THEN 'NaN' ELSE velocidade::VARCHAR::DECIMAL(38, 2)::VARCHAR END,
                 trajeto) AS label,
       latitude, longitude
FROM bus_positions
WHERE linha = 'BRTLAGO' AND snapshot_id IN (SELECT snapshot_id FROM current_snapshots)
