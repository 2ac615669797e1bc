-- Of each contract's usable rows in versions, the one that gets published.
SELECT DISTINCT ON (contract_id) * EXCLUDE (update_id, reported_at, published_at, raw_budget, is_usable)
FROM versions
WHERE is_usable
ORDER BY
    contract_id, completion_date IS NULL, completion_date DESC, description, category, status, budget, amount_paid,
    progress, region, province, contractor, start_date, infra_year, program_name, source_of_funds, latitude, longitude
