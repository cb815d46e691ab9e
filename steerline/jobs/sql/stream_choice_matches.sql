SELECT choice_id, record_id, captured_at, codigo, latitude, longitude
FROM (SELECT DISTINCT * FROM line_choices) c
LEFT JOIN records r ON r.feed_id = c.feed_id AND r.linha = c.linha AND abs(poll_us - epoch_us(chosen_at)) <= 60000000
