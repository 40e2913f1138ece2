WITH cells AS (
    SELECT s.input_seq, s.object_key, s.file_nbr, s.step, field_name, field_no,
           to_json(s.previous) ->> field_name AS old_value, to_json(s) ->> field_name AS new_value,
           field_name LIKE 'x12%' AND NOT s.previous.has_x12 AS appeared
    FROM {{feed_steps}} s,
         unnest(['id', 'file_nbr', 'bill_to_nbr', 'source_system', 'record_type', 'event_date', 'order_status',
                 'house_bill_nbr', 'weight_kg', 'total_charges', 'remarks', 'x12_cd', 'x12_event_desc',
                 'customer_id']) WITH ORDINALITY AS fields(field_name, field_no)
    WHERE s.has_x12 OR field_name NOT LIKE 'x12%'
)
SELECT * FROM cells WHERE appeared OR old_value IS DISTINCT FROM new_value
