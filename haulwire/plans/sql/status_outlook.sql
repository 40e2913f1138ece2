WITH moves AS (
    SELECT lag(status_code) OVER (PARTITION BY fk_order_no ORDER BY event_time, status_code) AS source,
           status_code AS target
    FROM (SELECT DISTINCT fk_order_no, status_code, event_time
          FROM {{milestone_records}}
          WHERE fk_order_no <> '' AND description IS NOT NULL AND event_time IS NOT NULL)
),
step AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM moves
    WHERE source IS NOT NULL
    GROUP BY source, target
)
SELECT a.source AS from_status, c.target AS to_status, sum(a.share * b.share * c.share) AS chance
FROM step a JOIN step b ON b.source = a.target JOIN step c ON c.source = b.target
GROUP BY ALL
