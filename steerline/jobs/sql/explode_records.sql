SELECT file_id, record_no, codigo, latitude, id_migracao_trajeto, linha, longitude, sentido, velocidade, trajeto, datahora
FROM json_records
