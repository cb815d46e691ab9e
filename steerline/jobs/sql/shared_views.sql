-- isfinite is spelt out because DuckDB drops a range check that a file's statistics, which ignore NaN, satisfy.
records AS (
    SELECT *,
           epoch_us(captured_at) AS poll_us,
           (captured_at AT TIME ZONE 'UTC')::DATE AS day,
           datahora::HUGEINT * 1000 - epoch_us(captured_at) AS ahead_us,
           coalesce(isfinite(latitude + longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                    AND NOT (latitude = 0 AND longitude = 0), false) AS located,
           coalesce(sentido IN ('ida', 'volta'), false) AS directed,
           coalesce(isfinite(velocidade) AND velocidade BETWEEN 0 AND 150, false) AS sane_speed
    FROM bus_positions
),
timely AS (
    SELECT *, make_timestamptz(datahora * 1000) AS fix_at, epoch_ms(datahora)::DATE AS fix_day
    FROM records
    WHERE codigo IS NOT NULL AND abs(ahead_us) <= 3600000000
),
fixes AS (
    SELECT * FROM timely WHERE located
    QUALIFY row_number() OVER (PARTITION BY codigo, datahora ORDER BY record_id) = 1
),
located_stations AS (
    SELECT * FROM stations
    WHERE isfinite(latitude + longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
),
near_station AS (
    SELECT r.record_id, s.station_id,
           2 * 6371000 * asin(least(1, sqrt(
             pow(sin(radians(s.latitude - r.latitude) / 2), 2)
             + cos(radians(r.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.longitude) / 2), 2)))) AS metres
    FROM timely r JOIN located_stations s ON r.latitude BETWEEN s.latitude - 0.002 AND s.latitude + 0.002
    WHERE r.located AND metres <= 150
),
station_fixes AS (
    SELECT * FROM fixes
    LEFT JOIN (SELECT record_id, first(station_id ORDER BY metres, station_id) AS station_id FROM near_station GROUP BY 1)
    USING (record_id)
),
good_snapshots AS (SELECT * FROM snapshot_log WHERE message IS NULL),
current_snapshots AS (
    SELECT * FROM good_snapshots
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
),
choices AS (
    SELECT *, lead(chosen_at) OVER (PARTITION BY feed_id ORDER BY chosen_at, choice_id) AS replaced_at
    FROM (SELECT DISTINCT * FROM line_choices WHERE linha IS NOT NULL)
),
steered AS (
    SELECT r.*, c.choice_id, coalesce(c.linha, 'BRTLAGO') AS in_force
    FROM (SELECT p.*, coalesce(l.arrived_at, p.captured_at) AS arrived_at
          FROM bus_positions p LEFT JOIN snapshot_log l USING (snapshot_id)) r
    LEFT JOIN choices c ON c.feed_id = r.feed_id AND c.chosen_at <= r.arrived_at
                       AND r.arrived_at < coalesce(c.replaced_at, 'infinity')
),
json_documents AS (
    SELECT *, CASE WHEN json_type(doc, '$.veiculos') = 'ARRAY' THEN json_extract(doc, '$.veiculos[*]') END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc FROM json_files)
),
first_deliveries AS (
    SELECT * FROM json_files WHERE ends_with(file_name, '.json')
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_name ORDER BY modified_at, file_id) = 1
),
json_objects AS (
    SELECT * FROM (SELECT file_id, feed_id, file_name, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no
                   FROM json_documents)
    WHERE json_type(item) = 'OBJECT'
),
json_records AS (
    SELECT file_id, feed_id, file_name, record_no,
           nullif(raw[1], '') AS codigo, numbers[2]::DOUBLE AS latitude, numbers[3]::DOUBLE AS id_migracao_trajeto,
           nullif(raw[4], '') AS linha, numbers[5]::DOUBLE AS longitude, nullif(raw[6], '') AS sentido,
           numbers[7]::DOUBLE AS velocidade, nullif(raw[8], '') AS trajeto,
           CASE WHEN regexp_full_match(numbers[9], '[+-]?\d+') THEN try_cast(numbers[9] AS BIGINT)
                ELSE try_cast(trunc(numbers[9]::DOUBLE) AS BIGINT) END AS datahora
    FROM (SELECT *, list_transform(raw, lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN x END) AS numbers
          FROM (SELECT *, json_extract_string(item, ['codigo', 'latitude', 'id_migracao_trajeto', 'linha', 'longitude', 'sentido', 'velocidade', 'trajeto', 'datahora']) AS raw
                FROM json_objects))
),
csv_headers AS (
    SELECT file_id, feed_id, modified_at, lines, lines[1] AS header, string_split(lines[1], ',') AS names
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_files)
),
csv_lines AS (
    SELECT *, string_split(line_text, ',') AS fields, len(fields) = len(names) AND line_text <> header AS fits
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line_text, generate_subscripts(lines, 1)::INT AS line_no FROM csv_headers)
    WHERE line_no > 1 AND line_text <> ''
),
csv_records AS (
    SELECT * EXCLUDE (raw, numbers),
           nullif(raw[1], '') AS codigo, numbers[2]::DOUBLE AS latitude, numbers[3]::DOUBLE AS id_migracao_trajeto,
           nullif(raw[4], '') AS linha, numbers[5]::DOUBLE AS longitude, nullif(raw[6], '') AS sentido,
           numbers[7]::DOUBLE AS velocidade, nullif(raw[8], '') AS trajeto,
           CASE WHEN regexp_full_match(numbers[9], '[+-]?\d+') THEN try_cast(numbers[9] AS BIGINT)
                ELSE try_cast(trunc(numbers[9]::DOUBLE) AS BIGINT) END AS datahora,
           CASE WHEN header <> 'codigo,latitude,id_migracao_trajeto,linha,longitude,sentido,velocidade,trajeto,datahora' THEN 'header'
                WHEN len(fields) < 9 THEN 'short'
                WHEN len(fields) > 9 THEN 'long'
                WHEN len(list_filter([2, 3, 5, 7], lambda i: raw[i] <> '' AND numbers[i] IS NULL)) > 0 THEN 'number'
           END AS reason
    FROM (SELECT *, list_transform(raw, lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN x END) AS numbers
          FROM (SELECT *, list_transform(['codigo', 'latitude', 'id_migracao_trajeto', 'linha', 'longitude', 'sentido', 'velocidade', 'trajeto', 'datahora'],
                                         lambda name: fields[list_position(names, name)]) AS raw
                FROM csv_lines))
),
result_lines AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                             lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT file_id, feed_id, batch_id, unnest(string_split(body, chr(10))) AS line_text,
                 generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no
          FROM result_files)
),
result_records AS (
    SELECT file_id, line_no, feed_id, batch_id,
           nullif(raw[1], '') AS codigo, nullif(raw[2], '') AS linha, numbers[3]::DOUBLE AS latitude,
           numbers[4]::DOUBLE AS longitude, nullif(raw[5], '') AS sentido, numbers[6]::DOUBLE AS velocidade,
           nullif(raw[7], '') AS trajeto
    FROM (SELECT *, list_transform(raw, lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN x END) AS numbers
          FROM (SELECT l.*, list_transform(['codigo', 'linha', 'latitude', 'longitude', 'sentido', 'velocidade', 'trajeto'],
                                           lambda name: l.fields[list_position(h.fields, name)]) AS raw
                FROM result_lines l JOIN result_lines h ON h.file_id = l.file_id AND h.line_no = 1
                WHERE l.line_no > 1 AND l.line_text <> '' AND len(l.fields) = len(h.fields)
                  AND (length(l.line_text) - length(replace(l.line_text, '"', ''))) % 2 = 0))
)
