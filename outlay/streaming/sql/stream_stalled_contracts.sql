WITH reports AS ({stream_clean_updates}),
contracts AS (
    SELECT contract_id, last(status ORDER BY reported_at, update_id) AS status, max(progress) AS best_progress,
        first(reported_at ORDER BY progress DESC, reported_at) AS best_since, max(reported_at) AS last_reported_at
    FROM reports GROUP BY contract_id
)
SELECT contracts.*, if(last_reported_at <= deadline, 'silent', 'no_progress') AS reason
FROM contracts, (SELECT max(reported_at) - INTERVAL 60 DAY AS deadline FROM reports)
WHERE status NOT IN ('COMPLETED', 'TERMINATED') AND best_progress < 100 AND best_since <= deadline
