SELECT file_id, feed_id,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored' WHEN doc IS NULL THEN 'invalid'
            WHEN len(items) > 0 THEN 'ok' WHEN len(items) = 0 THEN 'empty' ELSE 'error' END AS status,
       (CASE WHEN status = 'ok' THEN len(items) ELSE 0 END)::INT AS n_records,
       CASE WHEN status <> 'ignored' AND json_type(doc, '$.Message') = 'VARCHAR'
            THEN json_extract_string(doc, '$.Message') END AS message,
       try_strptime(regexp_extract(file_name, '^brt_(\d{14})\.json$', 1), '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' AS captured_at
FROM json_documents
