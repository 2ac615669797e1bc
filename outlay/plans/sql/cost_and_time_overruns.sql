WITH published AS ({published}), reports AS ({stream_clean_updates})
SELECT contract_id, count(*) AS report_count, original_budget, arg_max(budget, place) AS latest_budget,
    latest_budget::DOUBLE / original_budget AS budget_ratio,
    count(*) FILTER (budget <> budget_before) AS revision_count,
    (arg_max(completion_date, place) FILTER (completion_date IS NOT NULL) - original_completion)::INTEGER AS slip_days
FROM (
    SELECT r.*, p.budget AS original_budget, p.completion_date AS original_completion, row_number() OVER made AS place,
        ifnull(lag(r.budget) OVER made, p.budget) AS budget_before
    FROM reports AS r JOIN published AS p USING (contract_id)
    WINDOW made AS (PARTITION BY contract_id ORDER BY reported_at, update_id)
)
GROUP BY contract_id, original_budget, original_completion
