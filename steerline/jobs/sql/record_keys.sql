SELECT feed_id, field, count(*) AS n_records, count(*) FILTER (is_null) AS n_null, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) - count(DISTINCT file_id) FILTER (is_first) AS n_files_not_first
FROM (SELECT *, json_type(item, '/' || field) = 'NULL' AS is_null
      FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field
            FROM (SELECT *, record_no = min(record_no) OVER (PARTITION BY file_id) AS is_first FROM json_objects)))
GROUP BY feed_id, field
