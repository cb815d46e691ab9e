SELECT codigo, linha, latitude, longitude, sentido, velocidade, trajeto FROM bus_positions
