WITH kept AS (
    SELECT linha, velocidade, poll_us, poll_us // 300000000 * 300000000 AS start_us,
           len(list_filter([10, 11, 12, 13], lambda day_no:
               coalesce(l.arrived_at, r.captured_at) >= make_timestamptz(2025, 3, day_no, 11, 10, 0, 'UTC'))) AS wave
    FROM records r LEFT JOIN snapshot_log l USING (snapshot_id)
    WHERE sane_speed
), waves AS (
    SELECT wave, max(max(poll_us)) OVER (ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_us
    FROM kept GROUP BY wave
)
SELECT linha, make_timestamptz(start_us) AS window_start, count(*) AS n_records, avg(velocidade) AS mean_speed,
       start_us + 300000000 <= (SELECT max(poll_us) FROM kept) - 120000000 AS closed
FROM kept JOIN waves USING (wave)
WHERE newest_us IS NULL OR start_us + 300000000 > newest_us - 120000000
GROUP BY linha, start_us
