WITH sides AS (
    SELECT *,
           row_number() OVER (PARTITION BY object_key, file_nbr, record_type
                              ORDER BY {{time event_date}} NULLS LAST, input_seq) - 1 AS step,
           count(*) OVER (PARTITION BY object_key, file_nbr, record_type) - 1 AS last_step,
           bool_or(record_type = 'OLD') OVER (PARTITION BY object_key, file_nbr) AS has_old
    FROM {{prepared_feed}}
)
SELECT n.*, o AS previous
FROM sides n JOIN sides o ON n.object_key = o.object_key AND n.file_nbr = o.file_nbr
    AND n.step = CASE WHEN o.record_type = 'NEW' THEN o.step + 1 WHEN o.step = o.last_step THEN 0 END
WHERE n.record_type = 'NEW' AND n.has_old AND (n.event_type = 'Milestone' OR n.step = n.last_step)
