WITH promises AS (SELECT pk_order_no, {{usable_time eta_date_time}} AS promised_at FROM shipment_header)
SELECT pk_order_no, promised_at,
       last(status_code ORDER BY event_time, status_code) FILTER (event_time <= promised_at) AS status_code,
       max(event_time) FILTER (event_time <= promised_at) AS since,
       CASE WHEN since IS NOT NULL THEN min(event_time) FILTER (event_time > promised_at) END AS until
FROM promises LEFT JOIN {{milestone_records}} ON fk_order_no = nullif(pk_order_no, '') AND description IS NOT NULL
WHERE promised_at IS NOT NULL
GROUP BY ALL
