SELECT feed_id, make_timestamptz(epoch_us(captured_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n_snapshots, count(message) AS n_errors, count(*) FILTER (message IS NULL AND n = 0) AS n_empty,
       count(*) FILTER (delay_us > 60000000) AS n_late, count(*) - count(DISTINCT file_name) AS n_repeats,
       count(DISTINCT epoch_us(captured_at) // 60000000) FILTER (message IS NULL) AS good_minutes,
       sum(n)::BIGINT AS n_records, floor(max(delay_us) / 1000000)::BIGINT AS max_delay_s
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(captured_at) AS delay_us,
             (SELECT count(*) FROM bus_positions p WHERE p.snapshot_id = l.snapshot_id) AS n
      FROM snapshot_log l)
GROUP BY feed_id, hour_start
