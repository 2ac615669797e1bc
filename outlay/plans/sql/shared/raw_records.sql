-- The snapshot's and the feed's contract records in one table; update_id is null for the snapshot's.
SELECT * FROM raw_contracts
UNION ALL BY NAME
SELECT * FROM contract_updates
