-- Missing values per column of the table called audited, and its rows that repeat another's scalar columns.
WITH layout AS (
    SELECT column_name, column_type, (row_number() OVER ())::INTEGER AS column_position FROM (DESCRIBE FROM audited)
), cells AS (
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM audited)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), scalar_rows AS (
    SELECT list(cell ORDER BY column_position) AS scalars
    FROM cells JOIN layout USING (column_name)
    WHERE column_type NOT LIKE 'STRUCT%' AND column_type NOT LIKE '%]'
    GROUP BY row_no
)
SELECT column_name, column_position,
    count(row_no) - count(cell) AS null_count, count(*) FILTER (trim(cell) = '') AS blank_count,
    count(row_no) AS total_rows,
    (SELECT count(*) - count(DISTINCT scalars) FROM scalar_rows) AS duplicate_rows,
    if(
        'contractid' IN (SELECT column_name FROM layout),
        (SELECT count(*) - count(DISTINCT row(cell)) FROM cells WHERE column_name = 'contractid'),
        NULL
    ) AS duplicate_keys
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_position
