SELECT
    contractid AS contract_id, description, category, status, budget, amountpaid AS amount_paid, progress,
    location.region, location.province, contractor, startdate AS start_date, completiondate AS completion_date,
    try_cast(infrayear AS INTEGER) AS infra_year, programname AS program_name, sourceoffunds AS source_of_funds,
    latitude, longitude
FROM (
    SELECT
        * EXCLUDE (category, status, contractor, programname, sourceoffunds),
        nullif(trim(COLUMNS('^(category|status|contractor|programname|sourceoffunds)$')), '') AS '\1'
    FROM raw_contracts
)
WHERE budget > 0
