SELECT 1 AS run_no, 'raw_contracts' AS dataset, 'landed' AS action, count(*) AS row_count FROM raw_contracts
UNION ALL SELECT 2, 'raw_contracts', 'skipped', count(*) FROM raw_contracts
UNION ALL SELECT 2, 'contract_details', 'landed', count(*) FROM contract_details
