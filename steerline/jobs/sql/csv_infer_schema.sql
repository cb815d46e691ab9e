WITH named AS (
    SELECT DISTINCT file_id, feed_id, unnest(names) AS column_name FROM csv_headers
),
per_file AS (
    SELECT n.feed_id, n.file_id, column_name, count(value) AS n_values,
           max(CASE WHEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 1
                    WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 2
                    WHEN value IS NOT NULL THEN 3 END) AS width
    FROM named n LEFT JOIN csv_lines l ON l.file_id = n.file_id AND l.fits,
         LATERAL (SELECT nullif(fields[list_position(names, column_name)], '') AS value)
    WHERE column_name <> ''
    GROUP BY ALL
)
SELECT feed_id, column_name, ['bigint', 'double', 'string'][coalesce(max(width), 3)] AS inferred_type,
       count(*) AS n_files, sum(n_values)::BIGINT AS n_values, count(*) FILTER (width <> widest) AS n_files_differing
FROM (SELECT *, max(width) OVER (PARTITION BY feed_id, column_name) AS widest FROM per_file)
GROUP BY feed_id, column_name
