SELECT file_id, codigo, latitude, id_migracao_trajeto, linha, longitude, sentido, velocidade, trajeto, datahora
FROM csv_records
WHERE reason IS NULL
