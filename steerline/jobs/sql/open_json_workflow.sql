WITH keyed AS (
    SELECT *, list_sort([key FOR key IN list_distinct(json_keys(item))
                         IF json_extract_string(item, '/' || replace(replace(key, '~', '~0'), '/', '~1')) <> ''
                         AND key NOT IN ('codigo', 'latitude', 'id_migracao_trajeto', 'linha', 'longitude', 'sentido',
                                         'velocidade', 'trajeto', 'datahora')]) AS extra
    FROM json_objects WHERE file_id IN (SELECT file_id FROM first_deliveries)
)
SELECT file_id, record_no, nullif(item ->> 'codigo', '') AS codigo, nullif(item ->> 'linha', '') AS linha,
       nullif(item ->> 'ignicao', '') AS ignicao, nullif(item ->> 'sensores', '') AS sensores,
       CASE WHEN len(extra) > 0 THEN array_to_string(extra, ',') END AS extra_keys
FROM keyed
WHERE linha = 'BRTLAGO' OR len(extra) > 0
