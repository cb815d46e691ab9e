SELECT record_id, captured_at, codigo, latitude, id_migracao_trajeto, linha, longitude, sentido, velocidade, trajeto, datahora
FROM bus_positions
QUALIFY codigo IS NULL OR datahora IS NULL OR row_number() OVER (PARTITION BY codigo, datahora ORDER BY record_id) = 1
