SELECT 'contract_details' AS table_name, * FROM (WITH audited AS (FROM contract_details) FROM ({table_profile}))
UNION ALL SELECT 'contract_updates', * FROM (WITH audited AS (FROM contract_updates) FROM ({table_profile}))
UNION ALL SELECT 'lineitem', * FROM (WITH audited AS (FROM lineitem) FROM ({table_profile}))
UNION ALL SELECT 'documents', * FROM (WITH audited AS (FROM documents) FROM ({table_profile}))
UNION ALL SELECT 'embeddings', * FROM (WITH audited AS (FROM embeddings) FROM ({table_profile}))
