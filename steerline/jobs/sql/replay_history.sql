SELECT record_id, 1 AS generation, captured_at, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM bus_positions
WHERE linha = '417A1'
