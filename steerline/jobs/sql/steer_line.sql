SELECT record_id, feed_id, choice_id, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM steered
WHERE linha = in_force
