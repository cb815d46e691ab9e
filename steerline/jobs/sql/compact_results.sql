SELECT feed_id, make_timestamptz(epoch_us(modified_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n_files, count(*) FILTER (n = 0) AS n_empty_files, sum(n)::BIGINT AS n_records,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM (SELECT *, len(list_filter(string_split(body, chr(10))[2:], lambda line: line <> '')) AS n FROM result_files)
WHERE batch_id IS NOT NULL
GROUP BY feed_id, hour_start
