SELECT linha, make_timestamptz(poll_us // 3600000000 * 3600000000) AS hour_start, count(*) AS n_records,
       max(velocidade) AS max_speed,
       count(*) FILTER (velocidade > CASE WHEN captured_at < '2025-03-12 11:05:00+00' THEN 60 ELSE 40 END) AS n_fast
FROM records WHERE sane_speed
GROUP BY linha, hour_start
