-- The five panels for each row of filters, from its selected_contracts.
WITH lines AS (
    SELECT filter_id, 'kpi' AS panel, 'All' AS label, count(contract_id) AS n, ifnull(sum(budget), 0) AS money,
        ifnull(avg(progress), 0) AS avg_progress, 0 AS sort_key
    FROM filters LEFT JOIN selected_contracts USING (filter_id) GROUP BY filter_id
    UNION ALL SELECT filter_id, 'category', category, count(*), sum(budget), NULL, -sum(budget)
    FROM selected_contracts GROUP BY ALL
    UNION ALL SELECT filter_id, 'year', infra_year::VARCHAR, NULL, sum(budget), NULL, infra_year
    FROM selected_contracts GROUP BY ALL
    UNION ALL SELECT filter_id, 'status', status, count(*), NULL, NULL, -count(*) FROM selected_contracts GROUP BY ALL
    UNION ALL SELECT filter_id, 'contractor', contractor, NULL, sum(budget), NULL, -sum(budget)
    FROM selected_contracts GROUP BY ALL
)
SELECT filter_id, panel, label,
    (row_number() OVER (PARTITION BY filter_id, panel ORDER BY sort_key, label))::INTEGER AS sort_position,
    n AS project_count, money::DOUBLE AS total_budget, avg_progress
FROM lines
WHERE label IS NOT NULL
QUALIFY panel NOT IN ('category', 'contractor') OR sort_position <= 10
