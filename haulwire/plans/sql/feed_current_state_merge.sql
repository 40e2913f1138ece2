WITH deciding AS (
    SELECT *
    FROM {{typed_feed}}
    WHERE event_type IS NOT NULL AND id <> '' AND record_type IN ('OLD', 'NEW')
    QUALIFY object_key = arg_max(object_key, input_seq) OVER (PARTITION BY event_type, id)
)
SELECT event_type, id, input_seq, file_nbr, bill_to_nbr, event_date, order_status, weight_kg, total_charges
FROM deciding
WHERE record_type = 'NEW'
QUALIFY input_seq = max(input_seq) OVER (PARTITION BY event_type, id)
