WITH cells AS (
    SELECT input_seq, field_name, field_value, regexp_replace(field_value, '[ \x09-\x0D]+$', '') AS stripped,
           string_split(CASE field_name
               WHEN 'record_type' THEN 'OLD NEW'
               WHEN 'source_system' THEN 'TA TB TC EE'
               WHEN 'order_status' THEN 'APU SER COB REF APL WEB SOS SDE DGW TTC NEW SRS TPC PUP CAN OSD RCS LOD '
                                        || 'AAG AAO AAD OFD ADL DEL ED APD DAR HAW DAS' END, ' ') AS allowed
    FROM diff_feed UNPIVOT INCLUDE NULLS (
        field_value FOR field_name IN (file_nbr, bill_to_nbr, house_bill_nbr, record_type, source_system, order_status)
    )
)
SELECT input_seq, field_name, field_value,
       CASE WHEN allowed IS NULL THEN if(stripped <> '', NULL, 'missing')
            WHEN list_contains(allowed, field_value) OR field_value IS NULL AND field_name = 'order_status' THEN NULL
            WHEN list_contains(allowed, stripped) THEN 'padded'
            ELSE 'not_allowed' END AS problem,
       count(*) OVER (PARTITION BY input_seq)::INT AS row_problems
FROM cells
WHERE problem IS NOT NULL
