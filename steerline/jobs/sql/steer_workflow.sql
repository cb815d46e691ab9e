SELECT record_id, (poll_us >= low + (high - low + 1) // 3)::INT + (poll_us >= low + (high - low + 1) * 2 // 3)::INT AS generation,
       codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM records, (SELECT min(poll_us) AS low, max(poll_us) AS high FROM records)
WHERE linha = CASE WHEN generation = 1 THEN '417A1' ELSE 'BRTLAGO' END
