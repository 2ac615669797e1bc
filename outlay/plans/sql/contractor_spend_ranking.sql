WITH awarded AS ({awarded})
SELECT *, row_number() OVER places AS sort_position, rank() OVER (ORDER BY total_budget DESC) AS budget_rank,
    (sum(total_budget) OVER places)::DECIMAL(28, 2) AS cumulative_budget,
    cumulative_budget::DOUBLE / sum(total_budget) OVER () AS cumulative_share
FROM (SELECT contractor, sum(budget)::DECIMAL(28, 2) AS total_budget FROM awarded GROUP BY contractor)
WINDOW places AS (ORDER BY total_budget DESC, contractor)
