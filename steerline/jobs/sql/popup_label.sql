SELECT record_id,
       concat_ws('; ', linha, codigo, sentido,
                 CASE WHEN isnan(velocidade) THEN 'NaN' ELSE velocidade::VARCHAR::DECIMAL(38, 2)::VARCHAR END,
                 trajeto) AS label
FROM bus_positions
