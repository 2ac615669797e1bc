-- How often each term occurs in each contract of published.
SELECT contract_id, lower(word) AS term, count(*) AS occurrences
FROM (
    SELECT contract_id, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS word
    FROM (
        SELECT contract_id, description AS text FROM published
        UNION ALL SELECT DISTINCT trim(contractid), remarks FROM contract_details
    ) SEMI JOIN published USING (contract_id)
)
GROUP BY ALL
