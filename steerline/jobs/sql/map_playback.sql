WITH frames AS (
    SELECT DISTINCT feed_id, make_timestamptz((epoch_us(arrived_at) // 900000000 + 1) * 900000000) AS frame_at
    FROM good_snapshots
),
shown AS (
    SELECT f.feed_id, frame_at, first(snapshot_id ORDER BY captured_at DESC, snapshot_id DESC) AS snapshot_id
    FROM frames f JOIN good_snapshots s ON s.feed_id = f.feed_id AND s.arrived_at < f.frame_at
    GROUP BY f.feed_id, frame_at
)
SELECT frame_at, record_id, shown.feed_id, snapshot_id, codigo, latitude, longitude
FROM shown JOIN bus_positions USING (snapshot_id)
WHERE linha = 'BRTLAGO'
