WITH cleaned_records AS ({cleaned_records})
SELECT * FROM cleaned_records WHERE update_id IS NULL
