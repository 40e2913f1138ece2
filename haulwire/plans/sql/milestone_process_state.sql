SELECT fk_order_no, status_code,
       arg_max(CASE WHEN complete AND entitled THEN 'Processed' ELSE 'Error' END, sequence_no) AS process_state,
       max(sequence_no) AS last_sequence_no, count(*) AS attempts,
       count(*) FILTER (NOT (complete AND entitled)) AS failures
FROM {{milestone_lookups}}
WHERE fk_order_no <> ''
GROUP BY fk_order_no, status_code
