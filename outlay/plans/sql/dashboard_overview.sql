WITH filters AS (SELECT 0 AS filter_id), selected_contracts AS (SELECT 0 AS filter_id, * FROM ({published}))
SELECT * EXCLUDE (filter_id) FROM ({panels})
