-- Keep what the map needs.
SELECT codigo, linha, latitude, longitude, sentido, velocidade, trajeto FROM input2
