WITH raw_records AS ({well_formed_csv}), versions AS ({strict_columns})
SELECT * FROM ({winning_versions})
