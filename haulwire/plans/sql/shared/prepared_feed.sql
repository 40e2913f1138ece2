WITH codes AS (
    SELECT * FROM x12_cross_ref QUALIFY row_number() OVER (PARTITION BY status_cd ORDER BY ref_seq) = 1
)
SELECT f.* EXCLUDE (dropped, customer_id), x12_cd, x12_event_desc, customer_id, ref_seq IS NOT NULL AS has_x12
FROM {{screened_feed}} f LEFT JOIN codes ON event_type = 'Milestone' AND status_cd = order_status
WHERE dropped IS NULL
