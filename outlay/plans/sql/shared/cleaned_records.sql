-- Every snapshot and feed record, cleaned.
WITH raw_records AS ({raw_records})
SELECT * FROM ({strict_columns})
