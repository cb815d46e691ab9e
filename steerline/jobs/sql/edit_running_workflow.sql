SELECT file_id,
       CASE WHEN datahora // 1000 BETWEEN -62135596800 AND 253402300799 THEN make_timestamptz(datahora // 1000 * 1000000) END AS datahora,
       codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM csv_records,
     (SELECT epoch_us(min(modified_at)) AS low, epoch_us(max(modified_at)) AS high FROM csv_files)
WHERE reason IS NULL
  AND linha = CASE WHEN epoch_us(modified_at) < low + (high - low + 1) // 3 THEN 'BRTLAGO' ELSE '417A1' END
