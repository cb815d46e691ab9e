WITH runs AS (SELECT unnest([1, 2]) AS run_no), chosen AS (
    SELECT run_no, feed_id, epoch_us(chosen_at) // 3600000000 AS hour_no, linha FROM runs, line_choices
), running AS (
    SELECT run_no, feed_id, poll_us // 3600000000, linha FROM runs, records
    WHERE run_no = 2 OR captured_at < '2025-03-12 00:00:00+00'
), compared AS (
    SELECT 'either' AS kind, * FROM (FROM chosen UNION FROM running)
    UNION ALL SELECT 'both', * FROM (FROM chosen INTERSECT FROM running)
    UNION ALL SELECT 'chosen_only', * FROM (FROM chosen EXCEPT FROM running)
)
SELECT run_no, kind, feed_id, make_timestamptz(hour_no * 3600000000) AS hour_start, linha
FROM compared WHERE linha IS NOT NULL
