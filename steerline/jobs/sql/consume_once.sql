SELECT feed_id, file_name, file_id, CASE WHEN modified_at < '2025-03-16 11:00:00+00' THEN 1 ELSE 2 END AS run_no,
       (SELECT count(*) FROM json_files j WHERE j.feed_id = f.feed_id AND j.file_name = f.file_name) AS n_deliveries,
       (SELECT count(*) FROM json_objects o WHERE o.file_id = f.file_id) AS n_records
FROM first_deliveries f
