WITH csv_fields AS ({csv_fields})
SELECT column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')) AND count(try_cast(cell AS DATE)) = count(cell)
            THEN 'date'
        ELSE 'string'
    END AS column_type,
    count(one) - count(cell) AS null_count,
    count(*) FILTER (trim(cell) = '') AS blank_count,
    count(one) AS total_rows,
    (SELECT count(*) FROM csv_records) - count(one) AS skipped_records,
    count(one) - (SELECT count(DISTINCT csv_fields) FROM csv_fields) AS duplicate_rows,
    count(one) - (SELECT count(DISTINCT row(contractid)) FROM csv_fields) AS duplicate_keys
FROM (SELECT column_name FROM (DESCRIBE raw_contracts))
LEFT JOIN (
    SELECT *, 1 AS one FROM csv_fields UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) USING (column_name)
GROUP BY column_name
