SELECT file_id, feed_id, file_name, len(items)::INT AS n_records
FROM json_documents
WHERE items IS NOT NULL
