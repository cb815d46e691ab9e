SELECT file_id, line_no, codigo, linha, trajeto,
       make_timestamptz(epoch_us(modified_at) // 60000000 * 60000000) AS minute_start, NOT velocidade > 0 AS stopped,
       'timestamp' AS time_type, CASE WHEN count(velocidade) OVER () > 0 THEN 'boolean' ELSE 'string' END AS moving_type
FROM result_records r JOIN result_files USING (file_id)
WHERE r.batch_id IS NOT NULL
