WITH fates AS (
    SELECT object_key,
           CASE WHEN dropped IS NOT NULL THEN dropped
                WHEN count(DISTINCT record_type) OVER (PARTITION BY object_key, file_nbr, dropped) = 2 THEN 'paired'
                ELSE lower(record_type) || '_only' END AS fate
    FROM {{screened_feed}}
)
SELECT object_key, fate, count(*) AS row_count FROM fates GROUP BY ALL
