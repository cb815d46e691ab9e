SELECT file_id, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM json_records
WHERE linha = 'BRTLAGO' AND file_id IN (SELECT file_id FROM first_deliveries)
