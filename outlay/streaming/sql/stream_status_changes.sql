WITH reports AS ({stream_clean_updates}),
run_starts AS (
    FROM reports WHERE status <> 'UNKNOWN'
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY contract_id ORDER BY reported_at, update_id)
)
SELECT update_id, contract_id, reported_at AS changed_at, lag(status) OVER made AS old_status, status AS new_status,
    lag(reported_at) OVER made AS old_since
FROM run_starts
WINDOW made AS (PARTITION BY contract_id ORDER BY reported_at, update_id)
QUALIFY old_status IS NOT NULL
