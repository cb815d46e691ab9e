SELECT feed_id, linha, count(*) FILTER (is_json) AS n_json, count(*) FILTER (NOT is_json) AS n_csv,
       count(DISTINCT (is_json, file_id)) AS n_files
FROM (SELECT true AS is_json, feed_id, file_id, linha FROM json_records
      UNION ALL
      SELECT false, feed_id, file_id, linha FROM csv_records WHERE fits)
GROUP BY feed_id, linha
