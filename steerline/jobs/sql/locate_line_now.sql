SELECT feed_id, record_no, file_name, codigo, latitude, longitude,
       CASE WHEN datahora // 1000 BETWEEN -62135596800 AND 253402300799 THEN make_timestamptz(datahora // 1000 * 1000000) END AS datahora,
       concat_ws('; ', linha, codigo, sentido, velocidade::VARCHAR::DECIMAL(38, 2), trajeto) AS label
FROM json_records
WHERE linha = 'BRTLAGO' AND file_id IN (
    SELECT first(file_id ORDER BY file_name DESC, modified_at, file_id)
    FROM json_documents
    WHERE items IS NOT NULL AND regexp_full_match(file_name, 'brt_\d{14}\.json')
    GROUP BY feed_id)
