SELECT record_id, s.feed_id, snapshot_id, s.captured_at, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM current_snapshots s JOIN bus_positions USING (snapshot_id)
