WITH nodes AS (
    SELECT sequence_no, regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g') AS path, node.type, node.value
    FROM (SELECT DISTINCT sequence_no, {{json_object payload}} AS body FROM event_status_changes), json_tree(body) node
    WHERE fullkey <> '$'
)
SELECT path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       count(*) AS occurrences, min(sequence_no) AS first_sequence_no,
       max(length(coalesce(value ->> '$', 'null'))) AS longest
FROM nodes
WHERE type NOT IN ('OBJECT', 'ARRAY') OR value::VARCHAR IN ('{}', '[]')
GROUP BY ALL
