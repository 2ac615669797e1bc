WITH reports AS ({stream_clean_updates})
SELECT region, reported_at::DATE - days_back::INTEGER AS period_start, count(*) FILTER (NOT is_late) AS report_count,
    count(DISTINCT contract_id) FILTER (NOT is_late) AS contract_count,
    count(DISTINCT contract_id) FILTER (NOT is_late AND status = 'COMPLETED') AS completed_count,
    count(*) FILTER (is_late) AS late_count
FROM (SELECT *, published_at > reported_at + INTERVAL 14 DAY AS is_late, unnest(range(7)) AS days_back FROM reports)
GROUP BY ALL
