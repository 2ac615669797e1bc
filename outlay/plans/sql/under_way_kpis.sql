SELECT count(*) AS project_count, ifnull(sum(budget), 0)::DOUBLE AS total_budget,
    ifnull(avg(progress), 0) AS avg_progress
FROM ({works_under_way})
