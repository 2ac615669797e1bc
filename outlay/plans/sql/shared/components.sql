-- The smallest node that each node reaches over links (a, b), which hold both directions and a loop per node.
WITH RECURSIVE labels (node, component) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.component)
    FROM labels AS changed JOIN links ON a = changed.node JOIN recurring.labels AS known ON known.node = b
    WHERE changed.component < known.component
    GROUP BY b
)
SELECT * FROM labels
