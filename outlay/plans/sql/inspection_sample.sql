WITH published AS ({published})
SELECT contract_id, region, budget, region_budget, count(*)::INTEGER AS mark_count
FROM (
    SELECT *, sum(budget) OVER (PARTITION BY region ORDER BY contract_id) AS reach,
        (sum(budget) OVER (PARTITION BY region))::DECIMAL(28, 2) AS region_budget
    FROM published
), range(1, 100, 2) AS marks (percent)
WHERE (reach - budget) * 100 < region_budget * percent::INTEGER AND region_budget * percent::INTEGER <= reach * 100
GROUP BY ALL
