SELECT created_at::DATE AS created_day,
       CASE WHEN no_image THEN 'no_image'
            WHEN coalesce(fk_order_no, '') = '' OR coalesce(status_code, '') = ''
                 OR {{time event_date_time}} IS NULL THEN 'poison'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN created_at > event_time + INTERVAL 24 HOUR THEN 'late'
            ELSE 'on_time' END AS category,
       count(*) AS record_count, sum(copies - 1)::BIGINT AS redeliveries
FROM {{milestone_records}}
GROUP BY ALL
