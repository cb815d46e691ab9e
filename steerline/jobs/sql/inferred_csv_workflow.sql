WITH loads AS (
    SELECT * EXCLUDE (text), text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE END AS lotacao
    FROM (SELECT *, nullif(fields[list_position(names, 'lotacao')], '') AS text FROM csv_records WHERE fits)
)
SELECT file_id, line_no, codigo, linha, velocidade,
       CASE WHEN datahora // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamptz(datahora // 1000 * 1000000) END AS datahora,
       lotacao,
       (SELECT CASE WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
                    WHEN bool_and(lotacao IS NOT NULL) THEN 'double' ELSE 'string' END
        FROM loads WHERE text IS NOT NULL) AS lotacao_type
FROM loads
WHERE linha = 'BRTLAGO' OR lotacao >= 100
