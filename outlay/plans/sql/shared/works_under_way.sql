-- The published contracts of at least ten million, started since 2021, that are begun but not finished.
SELECT * FROM ({published})
WHERE budget >= 10000000 AND progress BETWEEN 1 AND 99 AND start_date >= DATE '2021-01-01'
