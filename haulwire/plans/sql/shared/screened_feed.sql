WITH filled AS (
    SELECT input_seq, object_key, event_type, coalesce(bill_to_nbr, '') = '' AS no_bill_to,
           coalesce(COLUMNS(* EXCLUDE (input_seq, object_key, event_type, arrived_at)), 'NA')
    FROM {{typed_feed}}
),
tokens AS (
    SELECT * FROM api_token QUALIFY row_number() OVER (PARTITION BY cust_nbr, source_system ORDER BY token_seq) = 1
),
judged AS (
    SELECT f.* EXCLUDE (no_bill_to), t.id AS customer_id,
           CASE WHEN event_type IS NULL THEN 'no_event_type'
                WHEN no_bill_to THEN 'no_bill_to'
                WHEN event_type = 'Milestone' AND f.source_system = 'EE' THEN 'excluded_system'
                WHEN record_type NOT IN ('OLD', 'NEW') THEN 'other_record_type'
                WHEN coalesce(t.id, '') IN ('', '0') THEN 'no_customer' END AS dropped
    FROM filled f LEFT JOIN tokens t ON t.cust_nbr = f.bill_to_nbr AND t.source_system = f.source_system
)
SELECT * REPLACE (
    coalesce(dropped, CASE WHEN event_type <> 'Milestone' AND input_seq < max(input_seq) OVER rivals
                           THEN 'superseded' END) AS dropped)
FROM judged
WINDOW rivals AS (PARTITION BY object_key, record_type, id, dropped)
