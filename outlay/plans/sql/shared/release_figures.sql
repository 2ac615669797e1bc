-- What the dashboard shows for each saved filter while the table called published is current.
WITH filters AS (FROM dashboard_filters), live AS (
    SELECT filter_id, count(*) AS n, sum(budget) AS money, avg(progress) AS progress
    FROM ({selected_contracts}) GROUP BY filter_id
), picked AS (
    SELECT filter_id, count(*) AS n, sum(budget) AS money
    FROM filters AS f JOIN published AS c ON f.region IN ('All', c.region) AND f.category IN ('All', c.category)
    GROUP BY filter_id
), postings AS ({postings})
SELECT filter_id, ifnull(live.n, 0) AS project_count, ifnull(live.money, 0)::DOUBLE AS total_budget,
    ifnull(live.progress, 0) AS avg_progress,
    ifnull(picked.n, 0) AS stored_count, ifnull(picked.money, 0)::DOUBLE AS stored_budget,
    (SELECT count(DISTINCT region) + count(DISTINCT category) + 1 FROM published) AS option_count,
    (SELECT count(*) FROM ({boundaries}) SEMI JOIN published USING (region)) AS covered_features,
    (SELECT count(DISTINCT term) FROM postings) AS term_count,
    (SELECT ifnull(sum(occurrences), 0)::BIGINT FROM postings) AS term_occurrences
FROM filters LEFT JOIN live USING (filter_id) LEFT JOIN picked USING (filter_id)
