WITH published AS ({published}),
chosen AS (
    SELECT trim(contractid) AS contract_id, count(*) OVER (PARTITION BY contract_id) AS detail_rows,
        procurement.award_date AS award_date, procurement.approved_budget AS approved_budget,
        procurement.procedure_name AS procedure_name, remarks, ifnull(len(components), 0)::INTEGER AS component_count,
        list_sum([line.cost FOR line IN components]) AS component_cost
    FROM contract_details
    QUALIFY 1 = row_number() OVER (
        PARTITION BY contract_id
        ORDER BY award_date DESC, approved_budget DESC, procedure_name DESC, remarks DESC, component_count DESC,
            component_cost DESC
    )
)
SELECT contract_id, description, region, contractor, budget, ifnull(detail_rows, 0) AS detail_rows,
    award_date, approved_budget, procedure_name, remarks, component_count, component_cost,
    abs(component_cost - budget) > 0.01 * budget::DOUBLE AS cost_mismatch
FROM published LEFT JOIN chosen USING (contract_id)
