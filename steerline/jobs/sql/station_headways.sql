WITH arrivals AS (
    SELECT * FROM (SELECT DISTINCT station_id, linha, sentido, codigo, datahora, fix_day AS day
                   FROM timely JOIN near_station USING (record_id) WHERE linha IS NOT NULL AND directed)
    QUALIFY coalesce(datahora - lag(datahora) OVER (PARTITION BY station_id, linha, sentido, codigo ORDER BY datahora) > 300000, true)
)
SELECT station_id, linha, sentido, day, count(*) AS n_arrivals, avg(headway) AS mean_headway_s, max(headway) AS max_headway_s,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_s
FROM (SELECT *, (datahora - lag(datahora) OVER (PARTITION BY station_id, linha, sentido, day ORDER BY datahora)) / 1000 AS headway
      FROM arrivals)
GROUP BY station_id, linha, sentido, day
HAVING n_arrivals >= 2
