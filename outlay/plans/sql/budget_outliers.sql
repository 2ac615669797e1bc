WITH published AS ({published}),
peers AS (
    SELECT category, infra_year, count(*) AS peer_count, list(budget ORDER BY budget) AS budgets,
        budgets[(peer_count + 3) // 4] AS lower_quartile, budgets[(peer_count + 1) // 2] AS median_budget,
        budgets[(3 * peer_count + 3) // 4] AS upper_quartile
    FROM published GROUP BY category, infra_year
)
SELECT contract_id, c.category, c.infra_year, budget, peer_count, lower_quartile, median_budget, upper_quartile,
    budget::DOUBLE / median_budget AS times_median
FROM published AS c JOIN peers AS p ON c.category = p.category AND c.infra_year IS NOT DISTINCT FROM p.infra_year
WHERE budget > upper_quartile + 3 * (upper_quartile::DECIMAL(28, 2) - lower_quartile)
