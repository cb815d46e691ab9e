WITH good AS (SELECT DISTINCT feed_id, captured_at FROM good_snapshots),
stretches AS (
    SELECT feed_id, captured_at AS last_good, lead(captured_at) OVER (PARTITION BY feed_id ORDER BY captured_at) AS next_good
    FROM good
    UNION ALL
    SELECT feed_id, NULL, min(captured_at) FILTER (message IS NULL) FROM snapshot_log GROUP BY feed_id
),
messages AS (
    SELECT s.feed_id, last_good, next_good, message, count(message) AS n
    FROM stretches s LEFT JOIN (SELECT * FROM snapshot_log WHERE message IS NOT NULL) e
      ON e.feed_id = s.feed_id AND e.captured_at > coalesce(last_good, '-infinity') AND e.captured_at < coalesce(next_good, 'infinity')
    GROUP BY ALL
)
SELECT feed_id, last_good, next_good, (epoch_us(next_good) - epoch_us(last_good)) // 1000000 AS gap_s,
       sum(n)::BIGINT AS n_errors, first(message ORDER BY n DESC, message) AS top_message
FROM messages
GROUP BY feed_id, last_good, next_good
HAVING coalesce(epoch_us(next_good) - epoch_us(last_good) > 90000000, n_errors > 0)
