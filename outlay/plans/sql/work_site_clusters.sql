WITH published AS ({published}), sited AS ({sited}), close_pairs AS ({close_pairs}),
links AS MATERIALIZED (SELECT a.contract_id AS a, b.contract_id AS b FROM close_pairs WHERE metres <= 50)
SELECT contract_id, component AS site_id, count(*) OVER site AS site_projects,
    (sum(budget) OVER site)::DECIMAL(28, 2) AS site_budget, count(DISTINCT contractor) OVER site AS site_contractors
FROM sited JOIN ({components}) ON node = contract_id
WINDOW site AS (PARTITION BY component)
