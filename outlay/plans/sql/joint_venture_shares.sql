WITH licensed AS ({licensed})
SELECT licence, count(*) FILTER (firms = 1) AS solo_count, count(*) FILTER (firms > 1) AS joint_count, partner_count,
    sum(budget)::DECIMAL(28, 2) AS involved_budget, sum(budget::DOUBLE / firms) AS attributed_budget
FROM (SELECT *, count(*) OVER (PARTITION BY contract_id) AS firms FROM licensed)
JOIN (
    SELECT own.licence, count(DISTINCT other.licence) - 1 AS partner_count
    FROM licensed AS own JOIN licensed AS other USING (contract_id) GROUP BY ALL
) USING (licence)
GROUP BY ALL
