SELECT linha, sentido, make_timestamptz((datahora // 300000 - back) * 300000000) AS window_start,
       count(*) AS n_records, avg(velocidade) AS mean_speed, max(velocidade) AS max_speed
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM records
      WHERE linha IS NOT NULL AND directed AND sane_speed AND abs(ahead_us) <= 600000000)
GROUP BY linha, sentido, window_start
