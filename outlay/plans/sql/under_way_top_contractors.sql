SELECT contractor, sum(budget)::DOUBLE AS total_budget
FROM ({works_under_way})
GROUP BY ALL
ORDER BY sum(budget) DESC, contractor
LIMIT 10
