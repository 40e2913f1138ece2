WITH used AS (
    SELECT * FROM {{milestone_records}} WHERE event_name = 'INSERT' AND status_code <> '' AND event_time IS NOT NULL
),
placed AS (
    SELECT 'tumbling' AS window_kind, date_trunc('hour', event_time) AS window_start, status_code, 1 AS hours FROM used
    UNION ALL
    SELECT 'sliding', time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])), status_code, 24
    FROM used
)
SELECT window_kind, window_start, status_code, window_start + to_hours(hours) AS window_end, count(*) AS record_count
FROM placed
GROUP BY ALL
