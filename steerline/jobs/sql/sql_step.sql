SELECT record_id, CASE WHEN velocidade = 0 THEN 'stopped' ELSE 'fast' END AS kind, codigo, upper(linha) AS linha, velocidade
FROM bus_positions
WHERE velocidade = 0 OR (velocidade > 60 AND velocidade <= 150 AND isfinite(velocidade))
