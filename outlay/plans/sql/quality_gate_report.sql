WITH published AS ({published}), light AS ({clean_light_contracts}),
candidates AS (
    SELECT 'strict' AS candidate, 1 AS one, * FROM published
    UNION ALL SELECT 'light', 1, * FROM light
), observations AS (
    FROM (
        SELECT candidate,
            count(one) - count(
                COLUMNS('^(contract_id|category|status|region|province|contractor|budget|amount_paid|progress)$')
            ) AS 'not_null_\1',
            min(budget) AS positive_budget,
            count(one) - count(DISTINCT contract_id) AS unique_key,
            count(one) AS row_bounds
        FROM (VALUES ('strict'), ('light')) AS offered (candidate) LEFT JOIN candidates USING (candidate)
        GROUP BY candidate
    ) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(* EXCLUDE (candidate))))
), findings AS (
    SELECT *, ifnull(CASE check_name
        WHEN 'positive_budget' THEN observed > 0
        WHEN 'row_bounds' THEN observed BETWEEN 1 AND (SELECT count(*) FROM raw_contracts)
        ELSE observed = 0
    END, false) AS passed
    FROM observations
)
SELECT *, bool_and(passed) OVER (PARTITION BY candidate) AS written FROM findings
