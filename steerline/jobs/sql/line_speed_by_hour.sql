SELECT linha, sentido, hour(epoch_ms(datahora))::INT AS hour_of_day, count(*) AS n_fixes,
       avg((velocidade = 0)::INT) AS stopped_share, avg(moving) AS mean_speed,
       quantile_cont(moving, 0.15) AS p15, quantile_cont(moving, 0.5) AS p50, quantile_cont(moving, 0.85) AS p85
FROM (SELECT *, nullif(velocidade, 0) AS moving FROM timely WHERE linha IS NOT NULL AND directed AND sane_speed
      QUALIFY row_number() OVER (PARTITION BY codigo, datahora ORDER BY record_id) = 1)
GROUP BY linha, sentido, hour_of_day
