SELECT file_id, line_no, codigo, latitude, id_migracao_trajeto, linha, longitude, sentido, velocidade, trajeto, datahora,
       nullif(array_to_string([names[i] || '=' || fields[i] FOR i IN range(1, len(names) + 1)
                               IF list_position(names, names[i]) < i OR names[i] NOT IN
                                  ['codigo', 'latitude', 'id_migracao_trajeto', 'linha', 'longitude', 'sentido', 'velocidade', 'trajeto', 'datahora']],
                              ';'), '') AS extra
FROM csv_records
WHERE fits
