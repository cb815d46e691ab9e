SELECT file_id, feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY modified_at DESC, file_name, file_id) AS recency,
       file_name, modified_at, strlen(body) AS size_bytes, batch_id IS NOT NULL AS is_committed
FROM result_files
WHERE ends_with(lower(file_name), '.csv')
