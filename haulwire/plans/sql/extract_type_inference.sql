WITH cells AS (
    SELECT object_key, field_name, CASE WHEN cell NOT IN ('', 'NA') THEN cell END AS v
    FROM diff_feed
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (input_seq, object_key, arrived_at))))
)
SELECT object_key, field_name,
       CASE count(v)
           WHEN 0 THEN 'void'
           WHEN count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'bigint'
           WHEN count(*) FILTER ({{is_number v}}) THEN 'double'
           WHEN count({{time v}}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(*) - count(v) AS missing_count, count(v) AS value_count
FROM cells
GROUP BY ALL
