-- The published rows that each row of filters selects.
SELECT f.filter_id, c.*
FROM filters AS f JOIN published AS c ON f.region IN ('All', c.region) AND f.category IN ('All', c.category)
WHERE f.filter_scope <> 'local' OR (
    c.budget BETWEEN f.budget_min::BIGINT * 1000000 AND f.budget_max::BIGINT * 1000000
    AND c.progress BETWEEN f.progress_min AND f.progress_max
    AND (f.date_from IS NULL OR c.start_date >= f.date_from)
)
