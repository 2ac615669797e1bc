WITH published AS ({published}), reports AS ({stream_clean_updates})
SELECT month_end, basis, status, count(*) AS project_count, sum(budget)::DECIMAL(28, 2) AS total_budget,
    sum(amount_paid)::BIGINT AS total_paid, avg(progress) AS avg_progress
FROM (
    SELECT DISTINCT ON (month_end, basis, contract_id) *
    FROM (FROM reports UNION ALL BY NAME FROM published),
        (SELECT last_day(make_date(2025, unnest(range(7, 13)), 1)) AS month_end),
        (SELECT unnest(['known', 'restated']) AS basis)
    WHERE update_id IS NULL OR (reported_at < month_end + 1 AND (basis = 'restated' OR published_at < month_end + 1))
    ORDER BY month_end, basis, contract_id, reported_at DESC, update_id DESC
)
GROUP BY ALL
