SELECT alert.record_id AS alert_id, near.record_id, near.captured_at, near.codigo, near.latitude, near.longitude,
       near.velocidade
FROM records alert JOIN records near
  ON near.codigo = alert.codigo AND near.record_id <> alert.record_id AND abs(near.poll_us - alert.poll_us) <= 120000000
WHERE alert.sane_speed AND alert.velocidade > 60
