WITH keyed AS (
    SELECT * REPLACE (trim(contractid) AS contractid) FROM raw_contracts WHERE trim(contractid) <> ''
), repeated AS (
    SELECT contractid AS contract_id, count(*) AS row_count, count(DISTINCT keyed) AS version_count,
        count(DISTINCT [COLUMNS(* EXCLUDE (contractid))]) AS '\0'
    FROM keyed GROUP BY contractid HAVING count(*) > 1
)
SELECT contract_id, row_count, version_count,
    ifnull(string_agg(column_name, ',' ORDER BY place) FILTER (value_count > 1), '') AS differing_columns
FROM repeated UNPIVOT (value_count FOR column_name IN (COLUMNS(* EXCLUDE (contract_id, row_count, version_count))))
JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE raw_contracts)) USING (column_name)
GROUP BY ALL
