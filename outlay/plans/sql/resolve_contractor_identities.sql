WITH named_members AS ({named_members}),
held AS (
    SELECT DISTINCT firm_name, unnest(licences) AS licence FROM named_members
), links AS (
    SELECT own.firm_name AS a, other.firm_name AS b FROM held AS own JOIN held AS other USING (licence)
    UNION SELECT firm_name, firm_name FROM named_members
), identities AS (
    SELECT node AS firm_name, component AS identity_name FROM ({components})
)
SELECT firm_name, identity_name, name_count, licence_count, project_count, total_budget
FROM identities
JOIN (
    SELECT identity_name, count(DISTINCT firm_name) AS name_count, count(DISTINCT licence) AS licence_count
    FROM identities LEFT JOIN held USING (firm_name) GROUP BY identity_name
) USING (identity_name)
JOIN (
    SELECT identity_name, count(*) AS project_count, sum(budget)::DECIMAL(28, 2) AS total_budget
    FROM (SELECT DISTINCT identity_name, contract_id, budget FROM identities JOIN named_members USING (firm_name))
    GROUP BY identity_name
) USING (identity_name)
