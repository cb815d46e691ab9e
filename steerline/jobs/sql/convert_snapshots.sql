SELECT feed_id, file_name[:-6] || '.csv' AS csv_name, record_no,
       codigo, latitude, id_migracao_trajeto, linha, longitude, sentido, velocidade, trajeto, datahora
FROM json_records
WHERE file_id IN (SELECT file_id FROM first_deliveries)
