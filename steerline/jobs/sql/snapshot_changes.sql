WITH ordered AS (
    SELECT snapshot_id, feed_id, lag(snapshot_id) OVER (PARTITION BY feed_id ORDER BY captured_at, snapshot_id) AS previous_id
    FROM good_snapshots
),
vehicles AS (
    SELECT snapshot_id, codigo, latitude, longitude FROM bus_positions WHERE codigo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, codigo ORDER BY record_id) = 1
),
counted AS (
    SELECT o.*,
           (SELECT count(*) FROM vehicles v WHERE v.snapshot_id = o.snapshot_id) AS n_now,
           (SELECT count(*) FROM vehicles v WHERE v.snapshot_id = o.previous_id) AS n_before,
           count(b.codigo) AS n_both,
           count(b.codigo) FILTER (a.latitude IS NOT DISTINCT FROM b.latitude
                                   AND a.longitude IS NOT DISTINCT FROM b.longitude) AS n_still
    FROM ordered o
    LEFT JOIN vehicles a ON a.snapshot_id = o.snapshot_id
    LEFT JOIN vehicles b ON b.snapshot_id = o.previous_id AND b.codigo = a.codigo
    GROUP BY o.snapshot_id, o.feed_id, o.previous_id
)
SELECT snapshot_id, feed_id, previous_id, n_now - n_both AS n_appeared, n_before - n_both AS n_vanished,
       n_both - n_still AS n_moved, n_still
FROM counted
