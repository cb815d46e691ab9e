SELECT linha, day, max(vehicles) AS peak_vehicles, first(minute ORDER BY vehicles DESC, minute) AS peak_at,
       count(*) AS active_minutes, avg(vehicles) AS mean_vehicles,
       rank() OVER (PARTITION BY day ORDER BY max(vehicles) DESC) AS day_rank
FROM (SELECT linha, day, make_timestamptz(poll_us // 60000000 * 60000000) AS minute, count(DISTINCT codigo) AS vehicles
      FROM timely
      WHERE linha IS NOT NULL AND abs(ahead_us) <= 600000000
      GROUP BY ALL)
GROUP BY linha, day
