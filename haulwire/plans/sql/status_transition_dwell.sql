WITH events AS (
    SELECT DISTINCT fk_order_no, status_code, event_time
    FROM {{milestone_records}}
    WHERE fk_order_no <> '' AND description IS NOT NULL AND event_time IS NOT NULL
),
moves AS (
    SELECT fk_order_no, status_code AS from_status, lead(status_code) OVER w AS to_status,
           epoch(lead(event_time) OVER w - event_time) / 3600 AS hours
    FROM events
    WINDOW w AS (PARTITION BY fk_order_no ORDER BY event_time, status_code)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT fk_order_no) AS order_count,
       avg(hours) AS mean_hours, max(hours) AS max_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
