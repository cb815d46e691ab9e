WITH shown AS (
    SELECT choice_id, l.snapshot_id, l.arrived_at, count(*) AS n_markers
    FROM choices c
    JOIN snapshot_log l ON l.feed_id = c.feed_id AND l.arrived_at >= c.chosen_at
                       AND l.arrived_at < coalesce(c.replaced_at, 'infinity')
    JOIN bus_positions p ON p.snapshot_id = l.snapshot_id AND p.linha = c.linha
    GROUP BY choice_id, l.snapshot_id, l.arrived_at
    QUALIFY row_number() OVER (PARTITION BY choice_id ORDER BY l.arrived_at, l.snapshot_id) = 1
)
SELECT choice_id, feed_id, replaced_at, snapshot_id, (epoch_us(arrived_at) - epoch_us(chosen_at)) // 1000000 AS wait_s,
       coalesce(n_markers, 0) AS n_markers
FROM choices LEFT JOIN shown USING (choice_id)
