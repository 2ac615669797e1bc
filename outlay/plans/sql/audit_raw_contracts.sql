WITH raw_duplicate_counts AS ({raw_duplicate_counts}),
missing AS (
    SELECT column_name,
        count(*) FILTER (cell IS NULL) AS null_count, count(*) FILTER (trim(cell) = '') AS blank_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_contracts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    if(column_type = 'VARCHAR', 'string', lower(split_part(column_type, '(', 1))) AS column_type,
    ifnull(null_count, 0) AS null_count, ifnull(blank_count, 0) AS blank_count,
    (2000 * null_count + total_rows) // (2 * total_rows) / 10 AS null_pct,
    total_rows, duplicate_rows, duplicate_keys
FROM (DESCRIBE raw_contracts) LEFT JOIN missing USING (column_name), raw_duplicate_counts
