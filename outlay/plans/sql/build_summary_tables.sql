WITH light AS ({clean_light_contracts}),
exact AS (
    SELECT * REPLACE (budget::VARCHAR::DECIMAL(28, 6) AS budget, progress::VARCHAR::DECIMAL(28, 6) AS progress)
    FROM light
), labelled AS (
    SELECT 'by_category' AS summary, ifnull(category, 'Unknown') AS label, budget, progress FROM exact
    UNION ALL SELECT 'by_region', ifnull(region, 'Unknown'), budget, NULL FROM exact
    UNION ALL SELECT 'by_status', ifnull(status, 'Unknown'), budget, NULL FROM exact
    UNION ALL SELECT 'by_year', infra_year::VARCHAR, budget, NULL FROM exact
    UNION ALL SELECT 'top_contractors', contractor, budget, NULL FROM exact
), sums AS (
    SELECT summary, label, count(*) AS project_count, round(sum(budget), 2)::DOUBLE AS total_budget,
        (sum(progress) * 1000000)::HUGEINT AS millionths, count(progress) AS n
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'total', 'total', count(*), round(sum(budget), 2)::DOUBLE, NULL, NULL FROM exact
)
SELECT summary, label,
    (row_number() OVER (
        PARTITION BY summary
        ORDER BY CASE summary
            WHEN 'by_year' THEN label::DOUBLE WHEN 'by_status' THEN -project_count ELSE -total_budget
        END, label
    ))::INTEGER AS sort_position,
    project_count, total_budget,
    sign(millionths) * ((abs(millionths) + 50000 * n) // (100000 * n)) / 10 AS avg_progress
FROM sums
QUALIFY summary <> 'top_contractors' OR sort_position <= 50
