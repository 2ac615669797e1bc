-- One row per contract and member of its contractor text that has a name.
WITH awarded AS ({awarded})
SELECT contract_id, budget, regexp_extract_all(member, '\((\d{1,18})\)', 1)::BIGINT[] AS licences,
    regexp_replace(regexp_replace(member, '\(\d+\)', '', 'g'), '[^\p{L}\p{Nd}]', '', 'g') AS firm_name
FROM (SELECT *, unnest(string_split(contractor, '/')) AS member FROM awarded)
WHERE firm_name <> ''
