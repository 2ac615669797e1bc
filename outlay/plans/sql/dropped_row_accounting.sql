WITH snapshot_versions AS ({snapshot_versions}),
judged AS (
    SELECT raw_budget, 1 AS one, CASE
        WHEN ifnull(contract_id, '') = '' THEN 'missing_key'
        WHEN raw_budget IS NULL THEN 'missing_budget'
        WHEN raw_budget <= 0 THEN 'non_positive_budget'
        WHEN 1 = row_number() OVER (
            PARTITION BY contract_id, is_usable
            ORDER BY completion_date IS NULL, completion_date DESC, description, category, status, budget, amount_paid,
                progress, region, province, contractor, start_date, infra_year, program_name, source_of_funds,
                latitude, longitude, raw_budget
        ) THEN 'published'
        ELSE 'superseded'
    END AS outcome
    FROM snapshot_versions
)
SELECT outcome, count(one) AS row_count, ifnull(sum(raw_budget), 0) AS raw_budget,
    count(one) / (SELECT nullif(count(*), 0) FROM raw_contracts) AS row_share
FROM (SELECT unnest(['missing_key', 'missing_budget', 'non_positive_budget', 'published', 'superseded']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
