WITH awarded AS ({awarded}),
members AS (
    SELECT *, min(infra_year) OVER (PARTITION BY contractor) AS cohort_year
    FROM awarded WHERE infra_year BETWEEN 2016 AND 2025
), cohorts AS (
    SELECT cohort_year, count(DISTINCT contractor) AS cohort_size FROM members GROUP BY cohort_year
)
SELECT cohort_year, infra_year, cohort_size, count(DISTINCT contractor) AS active_count,
    ifnull(sum(budget), 0)::DECIMAL(28, 2) AS total_budget, active_count / cohort_size AS retention
FROM (SELECT *, unnest(range(cohort_year, 2026))::INTEGER AS infra_year FROM cohorts)
LEFT JOIN members USING (cohort_year, infra_year)
GROUP BY cohort_year, infra_year, cohort_size
