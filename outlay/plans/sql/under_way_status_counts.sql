SELECT status, count(*) AS project_count FROM ({works_under_way}) GROUP BY ALL
