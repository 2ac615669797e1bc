-- The CSV records whose numbers, dates and location can be read, in the layout of raw_records.
WITH csv_fields AS ({csv_fields})
SELECT NULL AS update_id, NULL AS reported_at, NULL AS published_at, * REPLACE (
    try_cast(budget AS DOUBLE) AS budget, try_cast(amountpaid AS DOUBLE) AS amountpaid,
    try_cast(progress AS DOUBLE) AS progress,
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(startdate AS DATE) AS startdate, try_cast(completiondate AS DATE) AS completiondate,
    try(struct_pack(region := location ->> 'region', province := location ->> 'province')) AS location
)
FROM csv_fields
WHERE len([
        n FOR n IN [budget, amountpaid, progress, latitude, longitude]
        IF NOT regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    ]) = 0
    AND len([d FOR d IN [startdate, completiondate] IF d <> ifnull(try_cast(d AS DATE)::VARCHAR, '')]) = 0
    AND (location IS NULL OR (json_valid(location) AND regexp_matches(location, '^\s*\{')))
