SELECT published_at::DATE AS feed_date, count(*) AS row_count, count(DISTINCT update_id) AS report_count,
    count(DISTINCT update_id) FILTER (ifnull(trim(contractid), '') = '') AS missing_key_count,
    count(DISTINCT update_id) FILTER (budget IS NULL OR NOT isfinite(budget) OR budget <= 0) AS bad_budget_count,
    count(DISTINCT update_id) FILTER (published_at > reported_at + INTERVAL 7 DAY) AS late_count,
    count(DISTINCT update_id) FILTER (published_at < reported_at) AS early_count,
    floor(max(epoch_us(published_at) - epoch_us(reported_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM contract_updates
GROUP BY feed_date
