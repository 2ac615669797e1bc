WITH published AS ({published})
SELECT province, count(*) AS project_count, sum(budget)::DECIMAL(28, 2) AS total_budget, avg(progress) AS avg_progress
FROM published
WHERE region = 'Region Pell''Anor' AND start_date >= DATE '2019-01-01'
GROUP BY province
