SELECT record_id, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM bus_positions
WHERE linha = 'BRTLAGO'
