-- Each vehicle's latest line. The key keeps the result current as snapshots arrive.
-- @key codigo
SELECT codigo, max_by(linha, (datahora, file_id)) AS linha FROM input1 GROUP BY codigo
