SELECT file_id, line_no, reason, len(fields)::INT AS n_fields, line_text
FROM csv_records
WHERE reason IS NOT NULL
