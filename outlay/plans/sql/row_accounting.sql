WITH published AS ({published})
SELECT (SELECT count(*) FROM raw_contracts) AS raw_rows, count(*) AS clean_rows,
    (SELECT count(*) FROM raw_contracts) - count(*) AS dropped
FROM published
