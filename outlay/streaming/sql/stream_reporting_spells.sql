WITH reports AS ({stream_clean_updates}),
gaps AS (
    SELECT *, reported_at > lag(reported_at) OVER made + INTERVAL 30 DAY AS lapsed
    FROM reports
    WINDOW made AS (PARTITION BY contract_id ORDER BY reported_at, update_id)
)
SELECT contract_id, min(reported_at) AS spell_start, max(reported_at) AS spell_end, count(*) AS report_count,
    first(progress ORDER BY reported_at, update_id) AS first_progress,
    last(progress ORDER BY reported_at, update_id) AS last_progress
FROM (
    SELECT *, count(*) FILTER (lapsed) OVER (PARTITION BY contract_id ORDER BY reported_at, update_id) AS spell
    FROM gaps
)
GROUP BY contract_id, spell
