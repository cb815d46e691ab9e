SELECT * FROM result_records WHERE batch_id IS NOT NULL
