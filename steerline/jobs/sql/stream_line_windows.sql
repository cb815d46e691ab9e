SELECT linha, make_timestamptz(datahora // 300000 * 300000000) AS window_start, count(*) AS n_records,
       count(DISTINCT codigo) AS n_vehicles, count(*) FILTER (velocidade = 0) AS n_stopped
FROM records
WHERE abs(ahead_us) <= 600000000
GROUP BY linha, window_start
