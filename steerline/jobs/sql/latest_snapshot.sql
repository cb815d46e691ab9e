SELECT snapshot_id, * EXCLUDE (snapshot_id)
FROM bus_positions
WHERE snapshot_id IN (SELECT snapshot_id FROM current_snapshots)
