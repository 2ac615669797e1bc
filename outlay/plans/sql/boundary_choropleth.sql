WITH published AS ({published}), boundaries AS ({boundaries}), standardize_place_labels AS ({standardize_place_labels}),
figures AS (
    SELECT feature_id, prov, count(contract_id) AS project_count,
        ifnull(sum(budget), 0)::DECIMAL(28, 2) AS total_budget,
        avg(progress) AS avg_progress
    FROM boundaries LEFT JOIN (published JOIN standardize_place_labels USING (region, province))
        ON standard_province = prov
    GROUP BY ALL
), shaded AS (
    FROM figures WHERE project_count > 0
)
SELECT *, if(project_count = 0, 0, ceil(
    5 * (SELECT count(*) FROM shaded WHERE shaded.total_budget <= figures.total_budget) / (SELECT count(*) FROM shaded)
))::INTEGER AS shade
FROM figures
