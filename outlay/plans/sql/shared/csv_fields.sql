-- The CSV records with sound quoting and 16 fields, as text columns.
WITH split AS (
    SELECT [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
    ] AS f
    FROM csv_records
    WHERE regexp_full_match(csv_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),){16}')
)
SELECT f[1] AS contractid, f[2] AS description, f[3] AS category, f[4] AS status, f[5] AS budget,
    f[6] AS amountpaid, f[7] AS progress, f[8] AS location, f[9] AS contractor, f[10] AS startdate,
    f[11] AS completiondate, f[12] AS infrayear, f[13] AS programname, f[14] AS sourceoffunds,
    f[15] AS latitude, f[16] AS longitude
FROM split
