SELECT feed_id, file_id, concat_ws('; ', linha, codigo, sentido, velocidade::VARCHAR::DECIMAL(38, 2), trajeto) AS label,
       latitude, longitude
FROM result_records r
WHERE linha = coalesce((SELECT linha FROM choices c WHERE c.feed_id = r.feed_id AND replaced_at IS NULL), 'BRTLAGO')
  AND file_id IN (SELECT first(file_id ORDER BY modified_at DESC, file_name, file_id)
                  FROM result_files WHERE ends_with(lower(file_name), '.csv') GROUP BY feed_id)
