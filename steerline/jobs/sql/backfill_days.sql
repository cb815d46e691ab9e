SELECT record_id, day, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM records
WHERE linha = CASE WHEN day BETWEEN DATE '2025-03-11' AND DATE '2025-03-12' THEN '417A1' ELSE 'BRTLAGO' END
