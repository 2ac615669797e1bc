SELECT total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows,
    distinct_keys, total_rows - distinct_keys AS duplicate_keys
FROM (
    SELECT count(*) AS total_rows,
        count(DISTINCT row(*COLUMNS(* EXCLUDE (location)))) AS distinct_rows,
        count(DISTINCT row(contractid)) AS distinct_keys
    FROM raw_contracts
)
