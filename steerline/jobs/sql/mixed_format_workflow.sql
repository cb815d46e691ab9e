WITH taken AS (
    SELECT source, file_id
    FROM (SELECT 'json' AS source, * FROM json_files UNION ALL SELECT 'csv', * FROM csv_files)
    WHERE ends_with(file_name, '.' || source)
    QUALIFY row_number() OVER (PARTITION BY feed_id, left(file_name, -length(source))
                               ORDER BY modified_at, source DESC, file_id) = 1
)
SELECT source, file_id, codigo, linha, latitude, longitude, sentido, velocidade, trajeto
FROM (SELECT 'json' AS source, * FROM json_records UNION ALL BY NAME SELECT 'csv' AS source, * FROM csv_records WHERE fits)
JOIN taken USING (source, file_id)
WHERE linha = 'BRTLAGO'
