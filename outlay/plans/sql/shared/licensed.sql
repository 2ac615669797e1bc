-- One row per published contract and licence in its contractor text.
WITH published AS ({published})
SELECT DISTINCT contract_id, budget, unnest(regexp_extract_all(contractor, '\((\d{1,18})\)', 1))::BIGINT AS licence
FROM published
