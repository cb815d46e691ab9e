WITH signs AS (
    SELECT feed_id, arrived_at, arrived_at AS good_at FROM good_snapshots
    UNION ALL
    SELECT feed_id, min(arrived_at), NULL FROM snapshot_log GROUP BY feed_id
), arrivals AS (
    SELECT *, coalesce(minute - lag(minute) OVER (PARTITION BY feed_id ORDER BY minute) > 5, true) AS begins
    FROM (SELECT *, epoch_us(arrived_at) // 60000000 AS minute FROM signs)
)
SELECT feed_id, coalesce(max(good_at), min(arrived_at)) AS silent_since, min(good_at) AS serving_since,
       max(good_at) AS last_good, count(good_at) AS n_snapshots
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY feed_id ORDER BY minute) AS stretch FROM arrivals)
GROUP BY feed_id, stretch
HAVING max(minute) + 5 + 1 < (SELECT max(epoch_us(arrived_at)) // 60000000 FROM snapshot_log)
