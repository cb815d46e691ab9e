SELECT file_id, codigo, latitude, id_migracao_trajeto, linha, longitude, sentido, velocidade, trajeto,
       CASE WHEN datahora // 1000 BETWEEN -62135596800 AND 253402300799 THEN make_timestamptz(datahora // 1000 * 1000000) END AS datahora
FROM csv_records
WHERE reason IS NULL AND linha = 'BRTLAGO'
