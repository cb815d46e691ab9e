SELECT (3 - grouping(day) - grouping(linha) - grouping(sentido))::INT AS depth, day, linha, sentido,
       count(*) AS n_records, count(DISTINCT codigo) AS n_vehicles, avg(velocidade) FILTER (sane_speed) AS mean_speed
FROM records
GROUP BY ROLLUP (day, linha, sentido)
