WITH picks AS (
    SELECT picked_region, picked_category
    FROM (SELECT region AS picked_region FROM ({published}) UNION SELECT NULL),
        (SELECT category AS picked_category FROM ({published}) UNION SELECT NULL)
), filters AS (
    SELECT picks AS filter_id FROM picks
), selected_contracts AS (
    SELECT filter_id, c.*
    FROM filters JOIN ({published}) AS c
        ON c.region = ifnull(filter_id.picked_region, c.region)
        AND c.category = ifnull(filter_id.picked_category, c.category)
)
SELECT filter_id.picked_region, filter_id.picked_category, * EXCLUDE (filter_id) FROM ({panels})
