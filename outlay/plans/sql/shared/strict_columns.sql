-- The column rules of the published table, applied to every row of raw_records.
SELECT
    update_id, reported_at, published_at,
    budget AS raw_budget,
    coalesce(trim(contractid) <> '' AND budget > 0, false) AS is_usable,
    trim(contractid) AS contract_id,
    CASE WHEN trim(description) <> '' THEN trim(description) END AS description,
    if(trim(category) <> '', upper(trim(category)), 'UNKNOWN') AS category,
    if(trim(status) <> '', upper(trim(status)), 'UNKNOWN') AS status,
    try_cast(try_cast(round(budget * 100) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2)) AS budget,
    if(amountpaid IS NULL, 0, try_cast(amountpaid AS BIGINT)) AS amount_paid,
    if(progress IS NULL, 0, round(progress * 100) / 100) AS progress,
    if(trim(location.region) <> '', trim(location.region), 'Unknown') AS region,
    if(office <> '', office, 'Unknown') AS province,
    if(trim(contractor) <> '', upper(trim(contractor)), 'UNKNOWN CONTRACTOR') AS contractor,
    startdate AS start_date,
    completiondate AS completion_date,
    ifnull(written_year, year(ifnull(startdate, completiondate)))::INTEGER AS infra_year,
    if(trim(programname) <> '', trim(programname), 'Unknown') AS program_name,
    if(trim(sourceoffunds) <> '', trim(sourceoffunds), 'Unknown') AS source_of_funds,
    latitude, longitude
FROM (
    SELECT *,
        trim(if(location.province LIKE '%DEO', rtrim(location.province[:-4], E' \t\n\f\r'),
            location.province)) AS office,
        try_cast(infrayear AS INTEGER) AS written_year
    FROM raw_records
)
