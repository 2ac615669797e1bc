SELECT infra_year AS year, sum(budget)::DOUBLE AS total_budget
FROM ({works_under_way})
WHERE infra_year IS NOT NULL
GROUP BY ALL
