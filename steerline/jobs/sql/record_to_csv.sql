SELECT record_id,
       array_to_string(list_transform([codigo, linha, sentido, trajeto, datahora::VARCHAR], lambda v:
           CASE WHEN v IS NULL THEN ''
                WHEN v = '' OR regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                ELSE v END), ',') AS csv_line
FROM bus_positions
