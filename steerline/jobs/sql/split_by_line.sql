SELECT linha, day, count(*) AS n_records, count(DISTINCT codigo) AS n_vehicles,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM records
GROUP BY linha, day
