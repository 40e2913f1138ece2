WITH marked AS (
    SELECT fk_order_no, event_time,
           event_time > lag(event_time) OVER (PARTITION BY fk_order_no ORDER BY event_time) + INTERVAL 12 HOUR AS opens
    FROM {{milestone_records}}
    WHERE event_name = 'INSERT' AND fk_order_no <> '' AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY fk_order_no ORDER BY event_time) AS session_no FROM marked
)
SELECT fk_order_no, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS record_count
FROM numbered
GROUP BY fk_order_no, session_no
