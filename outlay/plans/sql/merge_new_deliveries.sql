WITH published AS ({published}), versions AS ({cleaned_records}), winning_versions AS ({winning_versions})
SELECT merged.*,
    CASE
        WHEN published.contract_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM published THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM winning_versions AS merged LEFT JOIN published ON merged.contract_id = published.contract_id
