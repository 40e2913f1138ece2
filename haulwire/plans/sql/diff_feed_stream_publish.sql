WITH paged AS (
    SELECT object_key, sns_flag, (row_number() OVER (PARTITION BY object_key ORDER BY sns_flag DESC) - 1) // 20 AS page
    FROM {{feed_events}}
)
SELECT object_key, coalesce(page, 0) AS page_no, event_type,
       count(*) FILTER (sns_flag = 'FULL') AS full_events, count(*) FILTER (sns_flag = 'DIFF') AS diff_events
FROM (SELECT DISTINCT object_key, event_type FROM {{typed_feed}}) LEFT JOIN paged USING (object_key)
WHERE event_type IS NOT NULL
GROUP BY ALL
