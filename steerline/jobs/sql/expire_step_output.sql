SELECT step_no, record_id, captured_at, codigo, latitude, longitude
FROM records JOIN (VALUES (1, DATE '2025-03-12'), (2, DATE '2025-03-11')) AS steps(step_no, kept_from) ON day >= kept_from
WHERE linha = 'BRTLAGO'
