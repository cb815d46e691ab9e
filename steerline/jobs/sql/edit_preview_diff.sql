SELECT codigo, linha, latitude, longitude, sentido, velocidade, trajeto,
       count(*) FILTER (linha = 'BRTLAGO') AS n_old,
       least(count(*) FILTER (sane_speed), 1) AS n_new
FROM records
WHERE upper(trim(linha, ' ')) = 'BRTLAGO'
GROUP BY codigo, linha, latitude, longitude, sentido, velocidade, trajeto
HAVING n_old <> n_new
