WITH published AS ({published}), build_summary_tables AS ({build_summary_tables})
SELECT 'raw_contracts' AS dataset, count(*) AS row_count, sum(budget) AS total_budget FROM raw_contracts
UNION ALL SELECT 'cleaned_dataset', count(*), sum(budget) FROM published
UNION ALL SELECT summary, count(label), sum(total_budget)
FROM (SELECT unnest(['by_category', 'by_region', 'by_year', 'by_status', 'top_contractors']) AS summary)
LEFT JOIN build_summary_tables USING (summary)
GROUP BY summary
