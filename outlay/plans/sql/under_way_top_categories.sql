SELECT category, sum(budget)::DOUBLE AS total_budget, count(*) AS project_count
FROM ({works_under_way})
GROUP BY ALL
ORDER BY sum(budget) DESC, category
LIMIT 10
