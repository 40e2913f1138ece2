WITH days AS (
    SELECT bill_to_nbr, unnest([ordered_at::DATE, delivered_at::DATE]) AS activity_day, unnest([true, false]) AS ordered
    FROM {{headers}}
),
counts AS (
    SELECT bill_to_nbr, activity_day, nullif(count(*) FILTER (ordered), 0) AS l,
           nullif(count(*) FILTER (NOT ordered), 0) AS r
    FROM days
    WHERE bill_to_nbr IS NOT NULL AND activity_day IS NOT NULL
    GROUP BY ALL
)
SELECT bill_to_nbr, activity_day, last_value(l IGNORE NULLS) OVER w AS ordered_count,
       last_value(r IGNORE NULLS) OVER w AS delivered_count
FROM counts
WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY activity_day)
