SELECT record_id, (captured_at >= '2025-03-12 00:00:00+00')::INT AS generation,
       codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM bus_positions
WHERE linha = 'BRTLAGO' AND (generation = 0 OR (velocidade > 0 AND NOT isnan(velocidade)))
