SELECT file_id, feed_id, row_number() OVER oldest_first - 1 AS batch_no, n_lines,
       (sum(n_lines) OVER oldest_first)::BIGINT AS lines_so_far
FROM (SELECT *, (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id) AS n_lines FROM csv_files f)
WINDOW oldest_first AS (PARTITION BY feed_id ORDER BY modified_at, file_name, file_id)
