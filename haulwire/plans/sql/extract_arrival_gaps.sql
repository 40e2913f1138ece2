WITH extracts AS (
    SELECT object_key, min(arrived_at) AS arrived_at, count(*) AS records, event_type
    FROM {{typed_feed}}
    WHERE event_type IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER arrivals AS gap
    FROM extracts
    WINDOW arrivals AS (PARTITION BY event_type ORDER BY arrived_at, object_key)
)
SELECT * EXCLUDE (gap), gap / 3600e6 AS gap_hours, median(gap) OVER kind / 3600e6 AS usual_gap_hours,
       gap > 2 * median(gap) OVER kind AS overdue
FROM gaps
WINDOW kind AS (PARTITION BY event_type)
