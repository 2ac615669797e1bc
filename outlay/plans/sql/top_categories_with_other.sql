WITH light AS ({clean_light_contracts}),
ranked AS (
    SELECT ifnull(category, 'Unknown') AS label, count(*) AS n, sum(budget::VARCHAR::DECIMAL(28, 6)) AS exact,
        row_number() OVER (ORDER BY round(exact, 2) DESC, label) AS place
    FROM light GROUP BY label
)
SELECT if(place > 10, 'Other', label) AS category, place > 10 AS is_other, least(place, 11)::INTEGER AS sort_position,
    sum(n)::BIGINT AS project_count, round(sum(exact), 2)::DOUBLE AS total_budget
FROM ranked GROUP BY ALL
