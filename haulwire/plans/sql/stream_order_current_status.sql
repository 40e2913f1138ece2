SELECT fk_order_no, status_code, event_time, sequence_no
FROM {{milestone_records}}
WHERE fk_order_no <> '' AND description IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fk_order_no ORDER BY event_time DESC, sequence_no DESC) = 1
