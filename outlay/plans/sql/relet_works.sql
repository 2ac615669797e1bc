WITH published AS ({published})
SELECT province, lower(array_to_string(regexp_extract_all(description, '[\p{L}\p{Nd}]+'), ' ')) AS work_text,
    count(*) AS contract_count, count(DISTINCT contractor) AS contractor_count,
    first(contract_id ORDER BY start_date, contract_id) AS first_contract_id,
    sum(budget)::DECIMAL(28, 2) AS total_budget,
    (sum(budget) - first(budget ORDER BY start_date, contract_id))::DECIMAL(28, 2) AS repeat_budget
FROM published
WHERE work_text <> ''
GROUP BY province, work_text
HAVING count(*) > 1
